SELECT created_at, event_type, user_id, username, repo_id, repo_name FROM timeline
