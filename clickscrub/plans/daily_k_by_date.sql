-- Figures that size synthetic users, per delivery date.
WITH per_user AS (
    SELECT delivery_date, user_id, count(DISTINCT session_id) AS sessions
    FROM web_events WHERE user_id IS NOT NULL GROUP BY delivery_date, user_id
),
users AS (SELECT delivery_date, count(*) AS known_users, avg(sessions) AS avg_sessions FROM per_user GROUP BY delivery_date),
anon AS (
    SELECT delivery_date, count(DISTINCT session_id) AS anonymous_sessions
    FROM web_events WHERE user_id IS NULL AND session_id IS NOT NULL GROUP BY delivery_date
),
figures AS (
    SELECT d.delivery_date, coalesce(u.known_users, 0) AS known_users, u.avg_sessions,
           CASE WHEN u.avg_sessions IS NULL OR round_even(u.avg_sessions, 0) < 1 THEN 1
                ELSE CAST(round_even(u.avg_sessions, 0) AS INTEGER) END AS k,
           coalesce(a.anonymous_sessions, 0) AS anonymous_sessions
    FROM (SELECT DISTINCT delivery_date FROM web_events) d
    LEFT JOIN users u USING (delivery_date) LEFT JOIN anon a USING (delivery_date)
)
SELECT delivery_date, known_users, avg_sessions, k, anonymous_sessions,
       (anonymous_sessions + k - 1) // k AS synthetic_ids, anonymous_sessions // k AS ids_floor
FROM figures
