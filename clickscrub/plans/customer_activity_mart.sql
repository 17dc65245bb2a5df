-- Clicks and purchases of every user id found in the cleaned clicks, accounts, orders or order lines.
WITH batch AS (SELECT delivery_date, id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser, traffic_source, uri, event_type FROM web_events),
per_user AS (SELECT delivery_date, user_id, count(DISTINCT session_id) AS sessions FROM batch WHERE user_id IS NOT NULL GROUP BY delivery_date, user_id),
k AS (SELECT delivery_date, CASE WHEN avg(sessions) IS NULL OR round_even(avg(sessions), 0) < 1 THEN 1
                                 ELSE CAST(round_even(avg(sessions), 0) AS BIGINT) END AS k
      FROM per_user GROUP BY delivery_date),
ranked AS (SELECT delivery_date, session_id, row_number() OVER (PARTITION BY delivery_date ORDER BY session_id) AS session_rank
           FROM (SELECT DISTINCT delivery_date, session_id FROM batch WHERE user_id IS NULL AND session_id IS NOT NULL)),
id_map AS (SELECT r.delivery_date, r.session_id,
                  'fake_id_' || CAST((r.session_rank - 1) // coalesce(k.k, 1) + 1 AS VARCHAR) || '_' || strftime(r.delivery_date + 1, '%Y-%m-%d') AS synthetic_user_id
           FROM ranked r LEFT JOIN k USING (delivery_date)),
imputed AS (SELECT b.delivery_date, b.id, coalesce(b.user_id, m.synthetic_user_id) AS user_id, b.sequence_number, b.session_id,
                   b.created_at, b.ip_address, b.city, b.state, b.postal_code, b.browser, b.traffic_source, b.uri, b.event_type
            FROM batch b LEFT JOIN id_map m ON b.user_id IS NULL AND b.delivery_date = m.delivery_date AND b.session_id = m.session_id),
numbered AS (SELECT *, row_number() OVER (PARTITION BY delivery_date, id, user_id ORDER BY created_at ASC NULLS LAST, sequence_number NULLS FIRST, session_id NULLS FIRST, ip_address NULLS FIRST, city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST, browser NULLS FIRST, traffic_source NULLS FIRST, uri NULLS FIRST, event_type NULLS FIRST) AS copy_no FROM imputed),
cleaned AS (SELECT * FROM numbered WHERE copy_no = 1 AND traffic_source IN ('Organic', 'YouTube', 'Email', 'Adwords', 'Facebook') AND event_type IN ('cancel', 'purchase', 'cart', 'department', 'home', 'product')),
clicked AS (SELECT user_id, count(*) AS clicks, count(DISTINCT session_id) AS sessions, max(created_at) AS last_click_at
            FROM cleaned WHERE user_id IS NOT NULL GROUP BY user_id),
accounts AS (SELECT CAST(id AS VARCHAR) AS user_id, created_at AS signup_at FROM site_users),
ordered AS (SELECT CAST(user_id AS VARCHAR) AS user_id, count(*) AS orders, max(created_at) AS last_order_at FROM shop_orders GROUP BY ALL),
bought AS (SELECT CAST(user_id AS VARCHAR) AS user_id, count(*) AS items, sum(sale_price) AS spent FROM order_lines GROUP BY ALL),
ids AS (SELECT user_id FROM clicked UNION SELECT user_id FROM accounts UNION SELECT user_id FROM ordered UNION SELECT user_id FROM bought)
SELECT i.user_id, a.user_id IS NOT NULL AS has_account, signup_at, coalesce(clicks, 0) AS clicks, coalesce(sessions, 0) AS sessions,
       last_click_at, coalesce(orders, 0) AS orders, last_order_at, coalesce(items, 0) AS items, coalesce(spent, 0) AS spent
FROM ids i LEFT JOIN clicked c ON c.user_id = i.user_id LEFT JOIN accounts a ON a.user_id = i.user_id
LEFT JOIN ordered o ON o.user_id = i.user_id LEFT JOIN bought b ON b.user_id = i.user_id
