-- Distinct sessions per known user of delivery date 2025-09-15.
WITH batch AS (SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events WHERE delivery_date = DATE '2025-09-15')
SELECT user_id, count(DISTINCT session_id) AS sessions FROM batch WHERE user_id IS NOT NULL GROUP BY user_id
