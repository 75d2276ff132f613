SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events
FROM session_events
GROUP BY user_id, session_no
