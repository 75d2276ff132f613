WITH starred AS (
    SELECT *, min(created_at) FILTER (event_type = 'WatchEvent')
                  OVER (PARTITION BY repo_id, user_id) AS star_at
    FROM timeline
    WHERE user_id IS NOT NULL AND repo_id IS NOT NULL
), forked AS (
    SELECT *, min(created_at) FILTER (event_type = 'ForkEvent' AND created_at >= star_at)
                  OVER (PARTITION BY repo_id, user_id) AS fork_at
    FROM starred
    WHERE star_at IS NOT NULL
)
SELECT repo_id,
       count(DISTINCT user_id) AS starred,
       count(DISTINCT user_id) FILTER (fork_at IS NOT NULL) AS forked,
       count(DISTINCT user_id) FILTER (
           event_type = 'PullRequestEvent' AND payload['action'] = 'opened'
           AND created_at >= fork_at
       ) AS pulled
FROM forked
GROUP BY repo_id
