WITH hours AS (
    SELECT range AS hour_start, count(created_at) AS events
    FROM range(TIMESTAMP '2022-04-01', TIMESTAMP '2022-06-01', INTERVAL 1 HOUR)
    LEFT JOIN timeline ON date_trunc('hour', created_at) = range
    GROUP BY ALL
)
SELECT hour_start,
       events,
       median(events) OVER (PARTITION BY dayname(hour_start), hour(hour_start)) AS typical,
       CASE WHEN events > 2 * typical THEN 'high'
            WHEN events < typical / 2 THEN 'low'
            ELSE 'normal' END AS verdict
FROM hours
