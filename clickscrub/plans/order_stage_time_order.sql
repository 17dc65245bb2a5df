-- Orders whose lifecycle times run backwards: first stage earlier than the latest earlier stage.
WITH s AS (
    SELECT order_id, created_at, shipped_at, delivered_at, returned_at,
           coalesce(shipped_at < created_at, false) AS bad_shipped,
           coalesce(delivered_at < greatest(created_at, shipped_at), false) AS bad_delivered,
           coalesce(returned_at < greatest(created_at, shipped_at, delivered_at), false) AS bad_returned
    FROM shop_orders
)
SELECT order_id,
       CASE WHEN bad_shipped THEN 'shipped' WHEN bad_delivered THEN 'delivered' ELSE 'returned' END AS bad_stage,
       CASE WHEN bad_shipped THEN shipped_at WHEN bad_delivered THEN delivered_at ELSE returned_at END AS stage_time,
       CASE WHEN bad_shipped THEN created_at WHEN bad_delivered THEN greatest(created_at, shipped_at)
            ELSE greatest(created_at, shipped_at, delivered_at) END AS previous_time
FROM s WHERE bad_shipped OR bad_delivered OR bad_returned
