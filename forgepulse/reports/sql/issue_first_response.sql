WITH on_issues AS (
    SELECT *, json_extract(try_cast(payload['issue'] AS JSON), '$.number')::VARCHAR AS number
    FROM timeline
    WHERE user_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
      AND regexp_full_match(number, '-?\d+')
), openings AS (
    SELECT repo_id, number, created_at AS opened_at, user_id AS author
    FROM on_issues
    WHERE event_type = 'IssuesEvent' AND payload['action'] = 'opened'
    QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at, user_id) = 1
), comments AS (
    FROM on_issues ANTI JOIN declared_bots USING (user_id) WHERE event_type = 'IssueCommentEvent'
), waits AS (
    SELECT o.repo_id, min(epoch_us(created_at) - epoch_us(opened_at)) / 1e6 AS seconds
    FROM openings AS o
    LEFT JOIN comments AS c
        ON c.repo_id = o.repo_id AND c.number = o.number
       AND created_at >= opened_at AND user_id <> author
    GROUP BY o.repo_id, o.number
)
SELECT repo_id, count(*) AS issues, count(seconds) AS answered, median(seconds) AS median_seconds
FROM waits
GROUP BY repo_id
