SELECT user_id, repo_id, count(*) AS contributions
FROM timeline ANTI JOIN declared_bots USING (user_id)
WHERE event_type IN ('PushEvent', 'PullRequestEvent')
  AND user_id IS NOT NULL AND repo_id IS NOT NULL
GROUP BY ALL
