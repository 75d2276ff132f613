SELECT day, user_id, username, avatar_url, event_type, count(*) AS count
FROM archive_events
GROUP BY archive_date, day, user_id, username, avatar_url, event_type
