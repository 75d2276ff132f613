WITH months AS (
    SELECT org_id,
           date_trunc('month', day)::DATE AS month,
           count(*) AS events,
           count(DISTINCT user_id) AS users,
           count(DISTINCT repo_id) AS repos,
           count(*) FILTER (isodow(day) > 5) / count(*) AS weekend_share
    FROM timeline
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(previous.events, 0) AS previous_events
FROM months AS this
LEFT JOIN months AS previous
    ON this.org_id IS NOT DISTINCT FROM previous.org_id
   AND this.month = previous.month + INTERVAL 1 MONTH
