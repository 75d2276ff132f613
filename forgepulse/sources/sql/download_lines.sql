-- The lines of both downloads. The date is null unless the file is an hourly one, and doc is null
-- unless the line is a JSON object.
WITH named AS (
    SELECT *, regexp_extract(
        file_name, '^(\d{4}-\d\d-\d\d)-(1?\d|2[0-3])\.json\.gz$', ['date', 'hour']) AS parts
    FROM (SELECT 'archive_lines' AS source, file_name, line FROM archive_lines
          UNION ALL
          SELECT 'refetched_lines', file_name, line FROM refetched_lines)
)
SELECT source,
       file_name,
       line,
       try_cast(parts.date AS DATE) AS archive_date,
       try_cast(parts.hour AS BIGINT) AS archive_hour,
       regexp_full_match(line, '[ \t]*') AS is_blank,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
FROM named
