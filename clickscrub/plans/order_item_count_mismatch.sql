-- Orders whose number of order lines differs from their item count.
SELECT o.order_id, o.num_of_item, coalesce(l.line_count, 0) AS line_count
FROM shop_orders o LEFT JOIN (SELECT order_id, count(*) AS line_count FROM order_lines GROUP BY order_id) l USING (order_id)
WHERE o.num_of_item IS NULL OR o.num_of_item <> coalesce(l.line_count, 0)
