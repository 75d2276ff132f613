-- One row per non-blank line of an hourly file, with flat columns and times in UTC.
WITH timed AS (
    SELECT *,
           json_extract_string(doc, '$.created_at') AS time_text,
           CASE WHEN regexp_full_match(time_text, '[\d-]{10}T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN try_cast(time_text AS TIMESTAMP)
                WHEN regexp_full_match(
                    time_text, '[\d-]{10}T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
           END AS created_at
    FROM download_lines
    WHERE archive_date IS NOT NULL AND NOT is_blank
)
SELECT *,
       created_at::DATE AS day,
       json_extract_string(doc, '$.id') AS event_id,
       json_extract_string(doc, '$.type') AS event_type,
       try_cast(json_extract(doc, '$.public')::VARCHAR AS BOOLEAN) AS is_public,
       try_cast(json_extract(doc, '$.actor.id')::VARCHAR AS BIGINT) AS user_id,
       json_extract_string(doc, '$.actor.login') AS username,
       json_extract_string(doc, '$.actor.avatar_url') AS avatar_url,
       try_cast(json_extract(doc, '$.repo.id')::VARCHAR AS BIGINT) AS repo_id,
       json_extract_string(doc, '$.repo.name') AS repo_name
FROM timed
