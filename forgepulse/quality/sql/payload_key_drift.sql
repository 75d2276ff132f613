WITH entries AS (
    SELECT event_type, archive_date, type_events, unnest(map_entries(payload)) AS entry
    FROM (SELECT *, count(*) OVER (PARTITION BY event_type) AS type_events FROM timeline)
)
SELECT event_type,
       entry.key AS payload_key,
       count(*) AS events,
       count(*) FILTER (entry.value IS NULL) AS null_values,
       count(*) / max(type_events) AS coverage,
       min(archive_date) AS first_seen,
       max(archive_date) AS last_seen,
       max(length(entry.value)) AS max_length
FROM entries
GROUP BY ALL
