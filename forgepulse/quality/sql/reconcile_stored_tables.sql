WITH sides (day, event_type, stored, unlike, counted) AS (
    SELECT make_timestamp(epoch_us(created_at))::DATE, event_type, count(*), 1, 0
    FROM stored_activity AS a
    GROUP BY created_at, event_type, a.user.id, a.repo.id
    UNION ALL
    SELECT day, event_type, 0, 0, count FROM stored_user_counts
)
SELECT day,
       event_type,
       sum(stored)::BIGINT AS activity_rows,
       sum(unlike)::BIGINT AS distinct_rows,
       sum(counted)::BIGINT AS counted_events,
       CASE sign(sum(stored - counted))
           WHEN 0 THEN 'match' WHEN 1 THEN 'more_activity' ELSE 'more_counted' END AS status
FROM sides
GROUP BY day, event_type
