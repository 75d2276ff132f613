WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER text <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
