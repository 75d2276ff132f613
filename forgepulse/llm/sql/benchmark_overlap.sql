WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL
          SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, width, unnest(list_transform(
               generate_series(1, len(words) - width + 1),
               lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM (SELECT *, least(len(words), 13) AS width FROM texts WHERE item_id IS NOT NULL)
    WHERE width > 0
), passages AS (
    SELECT doc_id, unnest(starts) AS start, unnest(list_transform(
               starts, lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM (SELECT *, generate_series(1, len(words) - width + 1) AS starts
          FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
          WHERE item_id IS NULL)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
