WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week
    FROM timeline
    WHERE user_id IS NOT NULL AND day IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week,
       (week - cohort_week) // 7 AS weeks_later,
       count(*) AS users,
       cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
