SELECT day::VARCHAR AS day,
       event_type,
       count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT repo_id) AS repos,
       min(created_at) AS first_at,
       max(created_at) AS last_at
FROM timeline
GROUP BY ALL
