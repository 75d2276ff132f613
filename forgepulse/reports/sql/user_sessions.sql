SELECT user_id,
       session_no,
       min(created_at) AS started_at,
       max(created_at) AS ended_at,
       count(*) AS events,
       count(*) FILTER (event_type = 'PushEvent') AS pushes,
       count(DISTINCT repo_id) AS repos
FROM session_events
GROUP BY user_id, session_no
