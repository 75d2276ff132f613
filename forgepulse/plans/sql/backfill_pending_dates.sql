WITH landed AS (
    SELECT DISTINCT archive_date AS logical_date
    FROM download_lines
    WHERE source = 'archive_lines' AND archive_date IS NOT NULL
), pending AS (
    SELECT unnest(generate_series(DATE '2022-04-01', max(logical_date), INTERVAL 1 DAY))::DATE
        AS logical_date
    FROM landed
    EXCEPT
    SELECT logical_date FROM load_runs WHERE outcome = 'success'
), stored AS (
    SELECT archive_date AS logical_date,
           count(*) AS activity_rows,
           count(DISTINCT (day, user_id, username, avatar_url, event_type)) AS rollup_rows
    FROM archive_events
    GROUP BY ALL
)
SELECT logical_date,
       CASE WHEN logical_date IN (FROM landed) THEN 'loaded' ELSE 'no_input' END AS status,
       coalesce(activity_rows, 0) AS activity_rows,
       coalesce(rollup_rows, 0) AS rollup_rows
FROM pending LEFT JOIN stored USING (logical_date)
