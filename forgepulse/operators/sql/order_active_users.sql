SELECT row_number() OVER (
           ORDER BY count(*) DESC, day NULLS LAST, user_id NULLS LAST, username NULLS LAST,
                    avatar_url NULLS LAST, event_type NULLS LAST
       ) AS position,
       day, user_id, username, avatar_url, event_type, count(*) AS count
FROM timeline
GROUP BY day, user_id, username, avatar_url, event_type
