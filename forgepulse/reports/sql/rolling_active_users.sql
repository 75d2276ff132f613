WITH active AS (
    SELECT DISTINCT user_id, day AS active_on, min(day) OVER (PARTITION BY user_id) AS first_seen
    FROM timeline
    WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT day,
       count(DISTINCT user_id) FILTER (active_on = day) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_seen = day) AS new_users
FROM (SELECT DATE '2022-04-01' + range::INTEGER AS day FROM range(61))
LEFT JOIN active ON active_on BETWEEN day - 27 AND day
GROUP BY day
