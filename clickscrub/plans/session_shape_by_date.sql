-- Per delivery date and session kind: sessions, clicks per session and duration in minutes.
WITH per_session AS (
    SELECT delivery_date, session_id, count(*) AS clicks,
           count(*) FILTER (WHERE user_id IS NULL) AS anonymous_rows,
           epoch_us(max(created_at)) - epoch_us(min(created_at)) AS duration_us
    FROM web_events WHERE session_id IS NOT NULL
    GROUP BY delivery_date, session_id
)
SELECT delivery_date, CASE WHEN anonymous_rows > 0 THEN 'anonymous' ELSE 'known' END AS session_kind,
       count(*) AS sessions, avg(clicks) AS avg_clicks, max(clicks) AS max_clicks,
       avg(duration_us) / 60000000.0 AS avg_minutes, max(duration_us) / 60000000.0 AS max_minutes
FROM per_session GROUP BY 1, 2
