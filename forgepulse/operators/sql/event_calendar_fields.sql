SELECT event_id,
       strftime(created_at, '%Y-%m-%d') AS day,
       created_at::DATE AS date,
       hour(created_at) AS hour,
       dayname(created_at) AS weekday
FROM timeline
