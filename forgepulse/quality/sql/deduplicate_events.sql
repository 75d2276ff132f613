SELECT event_id, archive_date, archive_hour, created_at, event_type, user_id, username, repo_id,
       CASE WHEN event_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY event_id) END
           AS deliveries
FROM timeline
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id
    ORDER BY archive_date, archive_hour, created_at NULLS LAST, event_type NULLS LAST,
             user_id NULLS LAST, username NULLS LAST, repo_id NULLS LAST) = 1
