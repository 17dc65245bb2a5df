-- Per delivery date: purchase clicks of signed-in users and whether the same user ordered within an hour.
WITH clicks AS (
    SELECT delivery_date, user_id, epoch_us(created_at) AS t
    FROM web_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND created_at IS NOT NULL
),
orders AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, epoch_us(created_at) AS t
    FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
flagged AS (
    SELECT c.delivery_date,
           EXISTS (SELECT 1 FROM orders o WHERE o.user_id = c.user_id AND abs(o.t - c.t) <= 3600000000) AS has_order
    FROM clicks c
)
SELECT delivery_date, count(*) AS purchase_clicks,
       count(*) FILTER (WHERE has_order) AS with_order,
       count(*) FILTER (WHERE NOT has_order) AS without_order
FROM flagged GROUP BY delivery_date
