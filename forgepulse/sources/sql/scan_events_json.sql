SELECT archive_date, archive_hour, event_id, event_type, created_at, is_public,
       user_id, username, repo_id, repo_name,
       try_cast(json_extract(doc, '$.org.id')::VARCHAR AS BIGINT) AS org_id,
       json_extract_string(doc, '$.org.login') AS org_login
FROM archive_events
