WITH april AS (
    FROM (SELECT event_type, make_timestamp(epoch_us(created_at))::DATE AS day FROM stored_activity
          UNION ALL
          SELECT event_type, day FROM archive_events)
    WHERE day BETWEEN '2022-04-01' AND '2022-04-30'
), answers (question, event_type, answer) AS (
    SELECT 'day', NULL::VARCHAR, day::VARCHAR FROM april
    UNION ALL SELECT 'weekday', NULL, dayname(day) FROM april
    UNION ALL SELECT 'day_by_event', event_type, day::VARCHAR FROM april
    UNION ALL SELECT 'weekday_by_event', event_type, dayname(day) FROM april
)
SELECT question, event_type, answer, count(*) AS events
FROM answers
GROUP BY question, event_type, answer
QUALIFY rank() OVER (PARTITION BY question, event_type ORDER BY count(*) DESC) = 1
