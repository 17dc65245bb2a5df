-- Rows of delivery date 2025-09-15, NULL user ids taken from the session's single known user.
WITH batch AS (SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events WHERE delivery_date = DATE '2025-09-15'),
single AS (SELECT session_id, min(user_id) AS known FROM batch
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL
           GROUP BY session_id HAVING count(DISTINCT user_id) = 1)
SELECT b.id, coalesce(b.user_id, s.known) AS user_id, b.sequence_number, b.session_id, b.created_at,
       b.ip_address, b.city, b.state, b.postal_code, b.browser, b.traffic_source, b.uri, b.event_type
FROM batch b LEFT JOIN single s ON b.user_id IS NULL AND b.session_id = s.session_id
