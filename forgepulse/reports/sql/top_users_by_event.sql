SELECT event_type,
       user_id,
       first(username ORDER BY day DESC, username DESC) FILTER (username IS NOT NULL) AS username,
       sum(count)::BIGINT AS events,
       rank() OVER (PARTITION BY event_type ORDER BY sum(count) DESC) AS rank
FROM stored_user_counts
WHERE day BETWEEN '2022-04-01' AND '2022-04-30' AND user_id IS NOT NULL
GROUP BY event_type, user_id
QUALIFY rank <= 10
