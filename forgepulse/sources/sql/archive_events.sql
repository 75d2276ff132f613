-- The events of the first download.
SELECT * FROM hourly_events WHERE source = 'archive_lines'
