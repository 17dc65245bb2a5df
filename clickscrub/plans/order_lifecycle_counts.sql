-- Orders reaching each lifecycle stage.
SELECT count(*) AS orders, count(created_at) AS created, count(shipped_at) AS shipped,
       count(delivered_at) AS delivered, count(returned_at) AS returned
FROM shop_orders
