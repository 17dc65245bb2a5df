-- Orders breaking each domain rule: status, buyer gender, item count.
SELECT 'status' AS rule, count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Complete', 'Shipped', 'Processing', 'Cancelled', 'Returned')) AS violations FROM shop_orders
UNION ALL
SELECT 'gender', count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) FROM shop_orders
UNION ALL
SELECT 'num_of_item', count(*) FILTER (WHERE num_of_item IS NULL OR num_of_item < 1) FROM shop_orders
