SELECT archive_date,
       make_timestamp(epoch_us(created_at))::DATE AS day,
       kept_attempt,
       count(*) FILTER (attempt = kept_attempt) AS rows_kept,
       count(*) FILTER (attempt < kept_attempt) AS rows_removed
FROM (SELECT *, max(attempt) OVER (PARTITION BY archive_date) AS kept_attempt FROM stamped_activity)
GROUP BY 1, 2, 3
