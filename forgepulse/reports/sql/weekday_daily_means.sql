WITH weekdays AS (
    SELECT date_trunc('month', day)::DATE AS month,
           dayname(day) AS weekday,
           count(*) AS events,
           count(DISTINCT day) AS days,
           count(*) / count(DISTINCT day) AS mean_events
    FROM timeline
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY month ORDER BY events DESC) AS rank_by_total,
       rank() OVER (PARTITION BY month ORDER BY mean_events DESC) AS rank_by_mean
FROM weekdays
