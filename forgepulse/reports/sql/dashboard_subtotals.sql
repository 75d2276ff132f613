SELECT month,
       CASE grouping(day, weekday, event_type)
           WHEN 7 THEN 'all' WHEN 6 THEN 'type'
           WHEN 5 THEN 'weekday' WHEN 4 THEN 'weekday_type'
           WHEN 3 THEN 'day' WHEN 2 THEN 'day_type'
       END AS level,
       day,
       weekday,
       event_type,
       count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT repo_id) AS repos
FROM (SELECT *, date_trunc('month', day)::DATE AS month, dayname(day) AS weekday FROM timeline)
WHERE created_at IS NOT NULL
GROUP BY month, GROUPING SETS ((), (day), (weekday)), ROLLUP (event_type)
