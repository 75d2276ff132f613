-- The event history with flat columns and times in UTC.
SELECT id AS event_id,
       type AS event_type,
       actor.id AS user_id,
       actor.login AS username,
       actor.avatar_url AS avatar_url,
       repo.id AS repo_id,
       repo.name AS repo_name,
       org.id AS org_id,
       payload,
       make_timestamp(epoch_us(e.created_at)) AS created_at,
       make_timestamp(epoch_us(e.created_at))::DATE AS day,
       archive_date,
       archive_hour
FROM timeline_events AS e
