SELECT repo_id,
       try_cast(payload['number'] AS BIGINT) AS number,
       payload['action'] AS action,
       json_extract(try_cast(payload['pull_request'] AS JSON), '$.merged')::VARCHAR = 'true'
           AS merged,
       created_at
FROM timeline
WHERE event_type = 'PullRequestEvent' AND repo_id IS NOT NULL AND created_at IS NOT NULL
  AND regexp_full_match(payload['number'], '-?\d+') AND number IS NOT NULL
