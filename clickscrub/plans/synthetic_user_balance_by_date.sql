-- Per delivery date: known users and their mean sessions, k, and the synthetic users' session counts.
WITH per_user AS (
    SELECT delivery_date, user_id, count(DISTINCT session_id) AS sessions
    FROM web_events WHERE user_id IS NOT NULL GROUP BY delivery_date, user_id
),
known AS (
    SELECT delivery_date, count(*) AS known_users, avg(sessions) AS avg_sessions_known,
           CASE WHEN avg(sessions) IS NULL OR round_even(avg(sessions), 0) < 1 THEN 1
                ELSE CAST(round_even(avg(sessions), 0) AS INTEGER) END AS k
    FROM per_user GROUP BY delivery_date
),
dates AS (
    SELECT d.delivery_date, coalesce(k.known_users, 0) AS known_users, k.avg_sessions_known, coalesce(k.k, 1) AS k
    FROM (SELECT DISTINCT delivery_date FROM web_events) d LEFT JOIN known k USING (delivery_date)
),
ranked AS (
    SELECT delivery_date, session_id, row_number() OVER (PARTITION BY delivery_date ORDER BY session_id) AS session_rank
    FROM (SELECT DISTINCT delivery_date, session_id FROM web_events WHERE user_id IS NULL AND session_id IS NOT NULL)
),
per_id AS (
    SELECT r.delivery_date, (r.session_rank - 1) // d.k AS slot, count(*) AS sessions
    FROM ranked r JOIN dates d USING (delivery_date) GROUP BY r.delivery_date, slot
),
synthetic AS (
    SELECT delivery_date, count(*) AS synthetic_users, avg(sessions) AS avg_sessions_synthetic,
           max(sessions) AS max_sessions_synthetic
    FROM per_id GROUP BY delivery_date
)
SELECT d.delivery_date, d.known_users, d.avg_sessions_known, d.k,
       coalesce(s.synthetic_users, 0) AS synthetic_users, s.avg_sessions_synthetic, s.max_sessions_synthetic
FROM dates d LEFT JOIN synthetic s USING (delivery_date)
