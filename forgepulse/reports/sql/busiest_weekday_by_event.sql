SELECT event_type, dayname(day) AS weekday, count(*) AS events
FROM timeline
WHERE day BETWEEN '2022-04-01' AND '2022-04-30'
GROUP BY event_type, weekday
QUALIFY rank() OVER (PARTITION BY event_type ORDER BY count(*) DESC) = 1
