WITH days AS (
    SELECT day, count(*) AS events, count(*) FILTER (user_id IN (FROM declared_bots)) AS bot_events
    FROM timeline
    WHERE day IS NOT NULL
    GROUP BY day
)
SELECT *,
       bot_events / events AS bot_share,
       rank() OVER (PARTITION BY date_trunc('month', day) ORDER BY events - bot_events DESC)
           AS rank_without_bots
FROM days
