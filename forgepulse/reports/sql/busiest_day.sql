SELECT day::VARCHAR AS day, count(*) AS events
FROM timeline AS t
WHERE t.day BETWEEN '2022-04-01' AND '2022-04-30'
GROUP BY t.day
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
