-- Each timed event of a user, with the number of the session that it belongs to.
WITH marked AS (
    SELECT *,
           coalesce(created_at > lag(created_at) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM timeline
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY created_at)
)
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
FROM marked
