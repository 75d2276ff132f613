WITH activity AS (
    SELECT make_timestamp(epoch_us(created_at))::DATE AS day,
           a.user.id AS user_id,
           a.user.login AS username,
           a.user.avatar_url AS avatar_url,
           event_type,
           created_at,
           a.repo.id AS repo_id
    FROM stored_activity AS a
), sides (day, event_type, stored, unlike, counted) AS (
    SELECT day, event_type, count(*), 1, 0
    FROM activity
    GROUP BY day, created_at, event_type, user_id, repo_id
    UNION ALL
    SELECT day, event_type, 0, 0, count FROM stored_user_counts
), sound AS (
    SELECT day AS sound_day
    FROM (SELECT day, sum(stored) AS stored, sum(unlike) AS unlike, sum(counted) AS counted
          FROM sides GROUP BY day, event_type)
    GROUP BY day
    HAVING bool_and(stored >= counted)
       AND sum(stored - unlike) <= 0.05 * sum(stored)
       AND sum(stored - unlike) < sum(unlike - counted)
)
SELECT day, user_id, username, avatar_url, event_type, count(*) AS count
FROM activity SEMI JOIN sound ON day IS NOT DISTINCT FROM sound_day
GROUP BY ALL
UNION ALL
FROM stored_user_counts ANTI JOIN sound ON day IS NOT DISTINCT FROM sound_day
