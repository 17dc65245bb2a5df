-- Product catalog with NULL text replaced by the placeholder brand 'Suli'.
SELECT id, cost, coalesce(category, 'Suli') AS category, coalesce(name, 'Suli') AS name, coalesce(brand, 'Suli') AS brand, retail_price, coalesce(department, 'Suli') AS department, coalesce(sku, 'Suli') AS sku, distribution_center_id FROM catalog_products
