-- Sessions of delivery date 2025-09-15 with rows with and without a user id.
WITH batch AS (SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events WHERE delivery_date = DATE '2025-09-15')
SELECT session_id,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_rows,
       count(*) FILTER (WHERE user_id IS NOT NULL) AS known_rows,
       count(DISTINCT user_id) AS known_users
FROM batch WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING count(*) FILTER (WHERE user_id IS NULL) > 0 AND count(*) FILTER (WHERE user_id IS NOT NULL) > 0
