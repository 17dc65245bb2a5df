-- Rows of delivery date 2025-09-15 outside mixed sessions.
WITH batch AS (SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events WHERE delivery_date = DATE '2025-09-15'),
mixed AS (SELECT session_id FROM batch WHERE session_id IS NOT NULL GROUP BY session_id
          HAVING count(*) FILTER (WHERE user_id IS NULL) > 0 AND count(*) FILTER (WHERE user_id IS NOT NULL) > 0)
SELECT * FROM batch WHERE session_id IS NULL OR session_id NOT IN (SELECT session_id FROM mixed)
