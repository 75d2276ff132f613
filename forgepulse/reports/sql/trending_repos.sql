WITH daily AS (
    SELECT repo_id, day, count(DISTINCT user_id) AS stars
    FROM timeline
    WHERE event_type = 'WatchEvent'
      AND user_id IS NOT NULL AND repo_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(earlier.stars), 0)::BIGINT AS prior_stars
    FROM daily AS today
    LEFT JOIN daily AS earlier
        ON earlier.repo_id = today.repo_id AND earlier.day BETWEEN today.day - 7 AND today.day - 1
    GROUP BY ALL
)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY 7 * stars - prior_stars DESC, repo_id)
           AS position,
       repo_id,
       stars,
       prior_stars
FROM compared
WHERE 7 * stars > prior_stars
QUALIFY position <= 10
