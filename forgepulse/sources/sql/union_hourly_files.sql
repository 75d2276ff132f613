SELECT archive_date, archive_hour, line
FROM download_lines
WHERE source = 'archive_lines' AND archive_date IS NOT NULL
