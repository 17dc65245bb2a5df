-- Order lines whose status differs from their order's status (NULL-safe).
SELECT l.id AS line_id, l.order_id, l.status AS line_status, o.status AS order_status
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE l.status IS DISTINCT FROM o.status
