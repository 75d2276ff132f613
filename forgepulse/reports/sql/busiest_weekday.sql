SELECT dayname(day) AS weekday, count(*) AS events
FROM timeline
WHERE day BETWEEN '2022-04-01' AND '2022-04-30'
GROUP BY weekday
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
