SELECT date_trunc('month', day)::DATE AS month, event_type, day, count(*) AS events
FROM timeline
WHERE day IS NOT NULL
GROUP BY event_type, day
QUALIFY rank() OVER (PARTITION BY month, event_type ORDER BY count(*) DESC) = 1
