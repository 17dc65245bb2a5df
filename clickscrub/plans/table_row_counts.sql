-- Row count of every shop table.
SELECT 'web_events' AS table_name, count(*) AS row_count FROM web_events
UNION ALL
SELECT 'event_lines' AS table_name, count(*) AS row_count FROM event_lines
UNION ALL
SELECT 'site_users' AS table_name, count(*) AS row_count FROM site_users
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 'catalog_products' AS table_name, count(*) AS row_count FROM catalog_products
