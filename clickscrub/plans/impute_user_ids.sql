-- Every row of delivery date 2025-09-15 with NULL user ids filled from the session's synthetic id.
WITH batch AS (SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events WHERE delivery_date = DATE '2025-09-15'),
per_user AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM batch WHERE user_id IS NOT NULL GROUP BY user_id),
k AS (SELECT CASE WHEN avg(sessions) IS NULL OR round_even(avg(sessions), 0) < 1 THEN 1
                  ELSE CAST(round_even(avg(sessions), 0) AS BIGINT) END AS k FROM per_user),
ranked AS (SELECT session_id, row_number() OVER (ORDER BY session_id) AS session_rank
           FROM (SELECT DISTINCT session_id FROM batch WHERE user_id IS NULL AND session_id IS NOT NULL)),
slots AS (SELECT session_id, (session_rank - 1) // k.k AS slot, k.k AS k, count(*) OVER () AS n FROM ranked, k)
SELECT b.id, coalesce(b.user_id, 'fake_id_' || CAST(s.slot + 1 AS VARCHAR) || '_2025-09-16') AS user_id,
       b.sequence_number, b.session_id, b.created_at, b.ip_address, b.city, b.state, b.postal_code,
       b.browser, b.traffic_source, b.uri, b.event_type
FROM batch b LEFT JOIN slots s ON b.user_id IS NULL AND b.session_id = s.session_id
