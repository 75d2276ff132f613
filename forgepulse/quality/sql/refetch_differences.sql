WITH versions AS (
    SELECT DISTINCT source, archive_date, event_id,
           (created_at, event_type, user_id, username, avatar_url, repo_id) AS version
    FROM hourly_events
    WHERE event_id IS NOT NULL
      AND archive_date IN (SELECT archive_date FROM download_lines WHERE source = 'refetched_lines')
), compared AS (
    SELECT archive_date,
           event_id,
           list(version ORDER BY version) FILTER (source = 'archive_lines') AS earlier,
           list(version ORDER BY version) FILTER (source = 'refetched_lines') AS later
    FROM versions
    GROUP BY ALL
)
SELECT archive_date,
       event_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END
           AS change
FROM compared
WHERE earlier IS DISTINCT FROM later
