SELECT file_name,
       CASE WHEN archive_date IS NULL THEN 'bad_file_name' ELSE 'blank' END AS verdict,
       count(*) AS line_count
FROM download_lines
WHERE source = 'archive_lines' AND (archive_date IS NULL OR is_blank)
GROUP BY ALL
UNION ALL
SELECT file_name,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN time_text IS NULL THEN 'missing_time'
            WHEN created_at IS NULL THEN 'bad_time'
            ELSE 'ok' END,
       count(*)
FROM archive_events
GROUP BY ALL
