WITH active AS (
    SELECT DISTINCT user_id, day FROM timeline WHERE user_id IS NOT NULL AND day IS NOT NULL
), starts AS (
    SELECT user_id, day AS start FROM active
    EXCEPT
    SELECT user_id, day + 1 FROM active
), runs AS (
    SELECT active.user_id, start, count(*) AS days
    FROM active ASOF JOIN starts ON active.user_id = starts.user_id AND day >= start
    GROUP BY ALL
)
SELECT user_id,
       sum(days)::BIGINT AS active_days,
       count(*) AS streaks,
       max(days) AS longest_days,
       first(start ORDER BY days DESC, start) AS longest_start
FROM runs
GROUP BY user_id
