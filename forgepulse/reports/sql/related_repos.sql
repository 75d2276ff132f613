WITH links AS (
    SELECT user_id, repo_id, count(*) OVER (PARTITION BY repo_id) AS size
    FROM timeline ANTI JOIN declared_bots USING (user_id)
    WHERE user_id IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY user_id, repo_id
), pairs AS (
    SELECT a.repo_id,
           b.repo_id AS related_repo_id,
           count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM links AS a JOIN links AS b ON a.user_id = b.user_id AND a.repo_id <> b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id)
           AS position,
       related_repo_id,
       shared_users,
       similarity
FROM pairs
QUALIFY position <= 5
