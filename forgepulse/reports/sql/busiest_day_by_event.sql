SELECT event_type, day::VARCHAR AS day, count(*) AS events
FROM timeline AS t
WHERE t.day BETWEEN '2022-04-01' AND '2022-04-30'
GROUP BY event_type, t.day
QUALIFY rank() OVER (PARTITION BY event_type ORDER BY count(*) DESC) = 1
