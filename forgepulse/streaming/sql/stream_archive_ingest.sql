SELECT archive_date, created_at, event_type, user_id, username, repo_id,
       day::VARCHAR AS day, hour(created_at) AS hour, dayname(created_at) AS weekday
FROM archive_events
