SELECT day, hour(created_at) AS hour, event_type, count(*) AS events
FROM archive_events
WHERE archive_date = '2022-05-01'
GROUP BY ALL
