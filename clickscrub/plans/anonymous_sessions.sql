-- Anonymous sessions of delivery date 2025-09-15.
WITH batch AS (SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events WHERE delivery_date = DATE '2025-09-15')
SELECT DISTINCT session_id FROM batch WHERE user_id IS NULL AND session_id IS NOT NULL
