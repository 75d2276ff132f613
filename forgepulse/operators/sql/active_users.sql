SELECT day, user_id, username, avatar_url, event_type, count(*) AS count
FROM timeline
GROUP BY ALL
