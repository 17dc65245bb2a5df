-- Rows, NULLs and lifecycle gaps of the business exports, and products after the fill.
WITH filled AS (SELECT id, cost, coalesce(category, 'Suli') AS category, coalesce(name, 'Suli') AS name, coalesce(brand, 'Suli') AS brand, retail_price, coalesce(department, 'Suli') AS department, coalesce(sku, 'Suli') AS sku, distribution_center_id FROM catalog_products)
SELECT 'site_users' AS table_name, 'raw' AS stage, 'rows' AS measure, CAST(NULL AS VARCHAR) AS column_name, count(*) AS value FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'id', count(*) FILTER (WHERE id IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'email', count(*) FILTER (WHERE email IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'age', count(*) FILTER (WHERE age IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'state', count(*) FILTER (WHERE state IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'street_address', count(*) FILTER (WHERE street_address IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'postal_code', count(*) FILTER (WHERE postal_code IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'city', count(*) FILTER (WHERE city IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'country', count(*) FILTER (WHERE country IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'traffic_source', count(*) FILTER (WHERE traffic_source IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM site_users
UNION ALL
SELECT 'site_users', 'raw', 'nulls', 'user_geom', count(*) FILTER (WHERE user_geom IS NULL) FROM site_users
UNION ALL
SELECT 'shop_orders' AS table_name, 'raw' AS stage, 'rows' AS measure, CAST(NULL AS VARCHAR) AS column_name, count(*) AS value FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'status', count(*) FILTER (WHERE status IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'returned_at', count(*) FILTER (WHERE returned_at IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'shipped_at', count(*) FILTER (WHERE shipped_at IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'delivered_at', count(*) FILTER (WHERE delivered_at IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'nulls', 'num_of_item', count(*) FILTER (WHERE num_of_item IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'delivered_not_shipped', NULL, count(*) FILTER (WHERE delivered_at IS NOT NULL AND shipped_at IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'raw', 'returned_not_delivered', NULL, count(*) FILTER (WHERE returned_at IS NOT NULL AND delivered_at IS NULL) FROM shop_orders
UNION ALL
SELECT 'catalog_products' AS table_name, 'raw' AS stage, 'rows' AS measure, CAST(NULL AS VARCHAR) AS column_name, count(*) AS value FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'id', count(*) FILTER (WHERE id IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'cost', count(*) FILTER (WHERE cost IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'category', count(*) FILTER (WHERE category IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'name', count(*) FILTER (WHERE name IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'brand', count(*) FILTER (WHERE brand IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'retail_price', count(*) FILTER (WHERE retail_price IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'department', count(*) FILTER (WHERE department IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products', 'raw', 'nulls', 'distribution_center_id', count(*) FILTER (WHERE distribution_center_id IS NULL) FROM catalog_products
UNION ALL
SELECT 'catalog_products' AS table_name, 'filled' AS stage, 'rows' AS measure, CAST(NULL AS VARCHAR) AS column_name, count(*) AS value FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'id', count(*) FILTER (WHERE id IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'cost', count(*) FILTER (WHERE cost IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'category', count(*) FILTER (WHERE category IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'name', count(*) FILTER (WHERE name IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'brand', count(*) FILTER (WHERE brand IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'retail_price', count(*) FILTER (WHERE retail_price IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'department', count(*) FILTER (WHERE department IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM filled
UNION ALL
SELECT 'catalog_products', 'filled', 'nulls', 'distribution_center_id', count(*) FILTER (WHERE distribution_center_id IS NULL) FROM filled
