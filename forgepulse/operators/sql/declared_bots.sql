SELECT DISTINCT user_id FROM timeline WHERE user_id IS NOT NULL AND ends_with(username, '[bot]')
