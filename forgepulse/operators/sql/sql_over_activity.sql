SELECT weekday,
       hour,
       count(*) AS events,
       count(DISTINCT a.user.id) AS users,
       count(DISTINCT a.repo.id) AS repos,
       count(*) FILTER (event_type = 'PushEvent') AS pushes
FROM stored_activity AS a
GROUP BY ALL
