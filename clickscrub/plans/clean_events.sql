-- Cleaned rows of delivery date 2025-09-15 (synthetic ids dated 2025-09-16).
WITH batch AS (
    SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state,
           postal_code, browser, traffic_source, uri, event_type
    FROM web_events
    WHERE delivery_date = DATE '2025-09-15'
),
per_user AS (
    SELECT user_id, count(DISTINCT session_id) AS sessions
    FROM batch WHERE user_id IS NOT NULL GROUP BY user_id
),
k AS (
    SELECT CASE WHEN avg(sessions) IS NULL OR round_even(avg(sessions), 0) < 1 THEN 1
                ELSE CAST(round_even(avg(sessions), 0) AS BIGINT) END AS k
    FROM per_user
),
ranked AS (
    SELECT session_id, row_number() OVER (ORDER BY session_id) AS session_rank
    FROM (SELECT DISTINCT session_id FROM batch WHERE user_id IS NULL AND session_id IS NOT NULL)
),
id_map AS (
    SELECT session_id,
           'fake_id_' || CAST((session_rank - 1) // k.k + 1 AS VARCHAR) || '_2025-09-16' AS synthetic_user_id
    FROM ranked, k
),
imputed AS (
    SELECT b.id, coalesce(b.user_id, m.synthetic_user_id) AS user_id, b.sequence_number, b.session_id,
           b.created_at, b.ip_address, b.city, b.state, b.postal_code, b.browser, b.traffic_source,
           b.uri, b.event_type
    FROM batch b LEFT JOIN id_map m ON b.user_id IS NULL AND b.session_id = m.session_id
),
deduped AS (
    SELECT * FROM imputed
    QUALIFY row_number() OVER (
        PARTITION BY id, user_id
        ORDER BY created_at ASC NULLS LAST, sequence_number NULLS FIRST, session_id NULLS FIRST,
                 ip_address NULLS FIRST, city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST,
                 browser NULLS FIRST, traffic_source NULLS FIRST, uri NULLS FIRST, event_type NULLS FIRST) = 1
)
SELECT * FROM deduped
WHERE traffic_source IN ('Organic', 'YouTube', 'Email', 'Adwords', 'Facebook')
  AND event_type IN ('cancel', 'purchase', 'cart', 'department', 'home', 'product')
