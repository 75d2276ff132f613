SELECT archive_date,
       CASE WHEN delay IS NULL THEN 'untimed'
            WHEN delay < 0 THEN 'early'
            WHEN delay = 0 THEN 'on_time'
            WHEN delay <= 24 THEN 'late'
            ELSE 'very_late' END AS lateness,
       count(*) AS events,
       count(DISTINCT day) FILTER (day <> archive_date) AS other_days,
       max(delay) AS max_delay_hours
FROM (SELECT *, (archive_date - day) * 24 + archive_hour - hour(created_at) AS delay FROM timeline)
GROUP BY ALL
