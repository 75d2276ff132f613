WITH files AS (
    SELECT DISTINCT source, archive_date, archive_date + to_hours(archive_hour) AS hour_start
    FROM download_lines
    WHERE archive_date IS NOT NULL
), missing AS (
    SELECT unnest(range(min(archive_date), max(archive_date) + 1, INTERVAL 1 HOUR)) AS hour_start
    FROM files WHERE source = 'archive_lines'
    EXCEPT
    SELECT hour_start FROM files WHERE source = 'archive_lines'
), runs AS (
    SELECT hour_start,
           hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS outage,
           hour_start IN (SELECT hour_start FROM files WHERE source = 'refetched_lines')
               AS recovered
    FROM missing
)
SELECT min(hour_start) AS first_hour,
       max(hour_start) AS last_hour,
       count(*) AS hours,
       count(*) FILTER (recovered) AS recovered_hours
FROM runs
GROUP BY outage
