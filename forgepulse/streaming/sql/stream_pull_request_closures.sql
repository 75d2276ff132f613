SELECT DISTINCT repo_id,
       number,
       opening.created_at AS opened_at,
       closing.created_at AS closed_at,
       (epoch_us(closing.created_at) - epoch_us(opening.created_at)) // 1000000 AS seconds_open
FROM pull_request_actions AS opening
JOIN pull_request_actions AS closing USING (repo_id, number)
WHERE opening.action = 'opened' AND closing.action = 'closed'
  AND closing.created_at BETWEEN opening.created_at AND opening.created_at + INTERVAL 168 HOUR
