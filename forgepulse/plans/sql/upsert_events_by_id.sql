SELECT event_id, source, archive_date, created_at, event_type, user_id, username, repo_id
FROM hourly_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY source = 'refetched_lines' DESC, archive_date DESC, archive_hour DESC, line DESC) = 1
