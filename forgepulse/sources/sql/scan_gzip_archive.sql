SELECT archive_date,
       count(*) AS events,
       count(created_at) AS timed_events,
       count(DISTINCT user_id) AS users,
       min(created_at) AS first_at,
       max(created_at) AS last_at
FROM archive_events
GROUP BY ALL
