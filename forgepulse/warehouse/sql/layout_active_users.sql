SELECT day,
       count(DISTINCT (user_id, username, avatar_url, event_type)) AS row_count,
       count(*) AS events,
       min(username) AS first_username,
       max(username) AS last_username
FROM timeline
GROUP BY ALL
