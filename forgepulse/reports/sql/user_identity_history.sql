WITH instants AS (
    SELECT user_id, created_at, username, avatar_url
    FROM timeline
    WHERE user_id IS NOT NULL AND username IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, created_at ORDER BY username DESC, avatar_url DESC NULLS LAST) = 1
), changes AS (
    FROM instants
    WINDOW in_time AS (PARTITION BY user_id ORDER BY created_at)
    QUALIFY username IS DISTINCT FROM lag(username) OVER in_time
         OR avatar_url IS DISTINCT FROM lag(avatar_url) OVER in_time
)
SELECT user_id,
       row_number() OVER versions AS version,
       username,
       avatar_url,
       created_at AS valid_from,
       lead(created_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY user_id ORDER BY created_at)
