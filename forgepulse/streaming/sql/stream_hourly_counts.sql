SELECT date_trunc('hour', created_at) AS hour_start, event_type, count(*) AS events
FROM timeline
WHERE (archive_date - day) * 24 + archive_hour - hour(created_at) BETWEEN 0 AND 2
GROUP BY ALL
