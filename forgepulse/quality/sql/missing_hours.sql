SELECT range::DATE AS day, hour(range) AS hour
FROM range(TIMESTAMP '2022-04-01', TIMESTAMP '2022-06-01', INTERVAL 1 HOUR)
EXCEPT
SELECT day, hour(created_at) FROM timeline
