-- Sales, cost and returns per month, department, category and brand; cancelled lines left out.
WITH products AS (SELECT id, cost, coalesce(department, 'Suli') AS department, coalesce(category, 'Suli') AS category, coalesce(brand, 'Suli') AS brand FROM catalog_products)
SELECT CAST(date_trunc('month', l.created_at) AS DATE) AS month, department, category, brand, count(*) AS lines,
       coalesce(sum(sale_price), 0) AS sales, coalesce(sum(cost), 0) AS cost,
       count(returned_at) AS returned_lines, coalesce(sum(sale_price) FILTER (WHERE returned_at IS NOT NULL), 0) AS returned_sales
FROM order_lines l LEFT JOIN products p ON p.id = l.product_id
WHERE l.status IS NULL OR lower(trim(l.status)) <> 'cancelled'
GROUP BY ALL
