-- Click user ids matching no account id written as plain decimal text.
SELECT user_id, count(*) AS rows, count(DISTINCT session_id) AS sessions
FROM web_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT CAST(id AS VARCHAR) FROM site_users WHERE id IS NOT NULL)
GROUP BY user_id
