WITH stars AS (
    SELECT repo_id, user_id,
           time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM timeline
    WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT repo_id, window_start, count(DISTINCT user_id) AS users
FROM stars
GROUP BY ALL
HAVING users >= 5
