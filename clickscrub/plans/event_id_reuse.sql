-- Event ids seen under two or more user ids, NULL counting as one value.
SELECT id, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS user_ids, count(*) AS rows
FROM web_events GROUP BY id
HAVING count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) >= 2
