WITH counts AS (
    SELECT event_type, day, count(*) AS events
    FROM timeline
    WHERE day BETWEEN '2022-04-01' AND '2022-05-31'
    GROUP BY ALL
), series AS (
    SELECT event_type, day, max(events) AS events
    FROM (FROM counts
          UNION ALL
          SELECT event_type, DATE '2022-04-01' + unnest(range(61))::INTEGER, 0
          FROM (SELECT DISTINCT event_type FROM counts))
    GROUP BY ALL
)
SELECT *,
       CASE WHEN day >= '2022-04-07' THEN avg(events) OVER (in_time ROWS 6 PRECEDING) END
           AS mean_7d,
       events / nullif(lag(events, 7) OVER in_time, 0) - 1 AS week_change
FROM series
WINDOW in_time AS (PARTITION BY event_type ORDER BY day)
