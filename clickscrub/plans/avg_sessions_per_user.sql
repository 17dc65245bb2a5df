-- Mean sessions per known user of delivery date 2025-09-15 and k (half to even, at least 1).
WITH batch AS (SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events WHERE delivery_date = DATE '2025-09-15'),
per_user AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM batch WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT avg(sessions) AS avg_sessions,
       CASE WHEN avg(sessions) IS NULL OR round_even(avg(sessions), 0) < 1 THEN 1
            ELSE CAST(round_even(avg(sessions), 0) AS INTEGER) END AS k
FROM per_user
