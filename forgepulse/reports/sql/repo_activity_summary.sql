SELECT repo_id,
       first(repo_name ORDER BY created_at DESC NULLS LAST, repo_name DESC)
           FILTER (repo_name IS NOT NULL) AS repo_name,
       count(*) AS events,
       count(*) FILTER (event_type = 'PushEvent') AS pushes,
       count(*) FILTER (event_type = 'WatchEvent') AS stars,
       count(*) FILTER (event_type = 'ForkEvent') AS forks,
       count(DISTINCT user_id) AS users,
       count(DISTINCT day) AS active_days,
       max(created_at) AS last_at
FROM timeline
WHERE repo_id IS NOT NULL
GROUP BY repo_id
