WITH orders AS (
  SELECT 'shop_orders' AS order_table, order_id, user_id, created_at AS ordered_at FROM shop_orders
  UNION ALL
  SELECT 'club_orders', order_id, user_id, created_at FROM club_orders
)
SELECT o.order_table, o.order_id, o.ordered_at, c.id AS click_id, c.created_at AS click_at,
       c.session_id, c.traffic_source, c.event_type
FROM orders o
LEFT JOIN web_events c ON c.user_id = CAST(o.user_id AS VARCHAR) AND c.created_at <= o.ordered_at
QUALIFY row_number() OVER (
  PARTITION BY o.order_table, o.order_id
  ORDER BY c.created_at DESC NULLS LAST, c.id DESC NULLS LAST, c.session_id DESC NULLS LAST,
           c.traffic_source DESC NULLS LAST, c.event_type DESC NULLS LAST) = 1
