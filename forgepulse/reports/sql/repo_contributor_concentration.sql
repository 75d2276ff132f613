WITH ranked AS (
    SELECT *,
           row_number() OVER by_size AS place,
           sum(contributions) OVER by_size AS so_far,
           sum(contributions) OVER (PARTITION BY repo_id) AS total
    FROM contribution_counts
    WINDOW by_size AS (PARTITION BY repo_id ORDER BY contributions DESC, user_id)
)
SELECT repo_id,
       max(total)::BIGINT AS contributions,
       count(*) AS contributors,
       arg_min(user_id, place) AS top_user_id,
       max(ranked.contributions / total) AS top_share,
       min(place) FILTER (2 * so_far >= total) AS core_size
FROM ranked
GROUP BY repo_id
