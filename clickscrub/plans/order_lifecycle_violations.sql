-- Rows of shop_orders that reached a stage without the stage before it (presence only).
SELECT count(*) FILTER (WHERE delivered_at IS NOT NULL AND shipped_at IS NULL) AS delivered_not_shipped,
       count(*) FILTER (WHERE returned_at IS NOT NULL AND delivered_at IS NULL) AS returned_not_delivered
FROM shop_orders
