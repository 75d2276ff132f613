WITH commits AS (
    SELECT user_id, repo_id, created_at,
           unnest(json_extract(try_cast(payload['commits'] AS JSON), '$[*]')) AS entry
    FROM timeline
    WHERE event_type = 'PushEvent'
)
SELECT translate(json_extract_string(entry, '$.author.email'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author_email,
       count(DISTINCT json_extract_string(entry, '$.sha')) AS commits,
       count(DISTINCT repo_id) AS repos,
       count(DISTINCT user_id) AS pushers,
       min(created_at) AS first_push_at,
       max(created_at) AS last_push_at
FROM commits
WHERE author_email IS NOT NULL AND json_extract_string(entry, '$.sha') IS NOT NULL
GROUP BY ALL
