SELECT make_timestamp(epoch_us(a.created_at)) AS created_at, event_type,
       a.user.id AS user_id, a.user.login AS username, a.user.avatar_url AS avatar_url
FROM stored_activity AS a
