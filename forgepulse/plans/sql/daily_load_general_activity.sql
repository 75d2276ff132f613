SELECT created_at,
       event_type,
       user_id,
       username,
       json_extract_string(doc, '$.actor.display_login') AS display_login,
       avatar_url,
       json_extract_string(doc, '$.actor.gravatar_id') AS gravatar_id,
       json_extract_string(doc, '$.actor.url') AS user_url,
       repo_id,
       repo_name,
       json_extract_string(doc, '$.repo.url') AS repo_url,
       day::VARCHAR AS day,
       hour(created_at) AS hour,
       dayname(created_at) AS weekday
FROM archive_events
