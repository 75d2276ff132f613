SELECT archive_date,
       day,
       count(*) AS activity_rows,
       count(DISTINCT (user_id, username, avatar_url, event_type)) AS rollup_rows,
       count(*) AS rollup_events
FROM hourly_events
WHERE source = 'refetched_lines'
   OR archive_date NOT IN (
       SELECT archive_date FROM download_lines
       WHERE source = 'refetched_lines' AND archive_date IS NOT NULL)
GROUP BY ALL
