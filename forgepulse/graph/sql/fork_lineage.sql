WITH RECURSIVE parents AS (
    SELECT fork AS repo_id, min(parent) AS parent_id
    FROM (SELECT repo_id AS parent,
                 try_cast(json_extract(try_cast(payload['forkee'] AS JSON), '$.id')::VARCHAR
                          AS BIGINT) AS fork
          FROM timeline
          WHERE event_type = 'ForkEvent')
    WHERE fork <> parent
    GROUP BY fork
), descent AS (
    SELECT repo_id, parent_id AS root_id, 1::BIGINT AS depth
    FROM parents
    WHERE parent_id NOT IN (SELECT repo_id FROM parents)
    UNION ALL
    SELECT parents.repo_id, root_id, depth + 1
    FROM descent JOIN parents ON parents.parent_id = descent.repo_id
)
SELECT repo_id, parent_id, root_id, depth, family_forks
FROM parents
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_forks FROM descent)
    USING (repo_id)
