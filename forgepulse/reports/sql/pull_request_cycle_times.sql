WITH openings AS (
    SELECT repo_id, number, min(created_at) AS opened_at
    FROM pull_request_actions
    WHERE action = 'opened'
    GROUP BY ALL
), decided AS (
    SELECT o.*,
           CASE WHEN action = 'closed' AND merged THEN 'merged'
                WHEN action = 'closed' THEN 'closed'
                ELSE 'open' END AS state,
           CASE WHEN action = 'closed' THEN created_at END AS closed_at
    FROM openings AS o
    LEFT JOIN pull_request_actions AS a
        ON a.repo_id = o.repo_id AND a.number = o.number
       AND action IN ('closed', 'reopened') AND created_at >= opened_at
    QUALIFY row_number() OVER (
        PARTITION BY o.repo_id, o.number
        ORDER BY created_at DESC, list_position(['merged', 'closed', 'open'], state)) = 1
)
SELECT *, (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS seconds_open FROM decided
