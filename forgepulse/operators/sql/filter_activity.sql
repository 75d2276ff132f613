SELECT created_at, event_type, user_id, username, repo_id, repo_name,
       day::VARCHAR AS day, hour(created_at) AS hour, dayname(created_at) AS weekday
FROM timeline
WHERE created_at >= '2022-04-01' AND created_at < '2022-05-01'
  AND event_type IN ('PushEvent', 'PullRequestEvent')
