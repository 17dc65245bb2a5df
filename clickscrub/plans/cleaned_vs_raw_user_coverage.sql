-- Delivered rows without a user id, and cleaned rows under synthetic and real ids, per date.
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
raw AS (SELECT delivery_date, count(*) AS raw_rows, avg(CAST(user_id IS NULL AS INTEGER)) AS raw_missing_share FROM batch GROUP BY delivery_date),
ids AS (SELECT DISTINCT delivery_date, synthetic_user_id FROM id_map),
clean AS (SELECT c.delivery_date, count(*) AS clean_rows, count(i.synthetic_user_id) AS synthetic_rows,
                 count(*) FILTER (WHERE c.user_id IS NOT NULL AND i.synthetic_user_id IS NULL) AS real_rows
          FROM cleaned c LEFT JOIN ids i ON c.delivery_date = i.delivery_date AND c.user_id = i.synthetic_user_id GROUP BY c.delivery_date)
SELECT delivery_date AS batch_date, raw_rows, raw_missing_share, coalesce(clean_rows, 0) AS clean_rows,
       coalesce(synthetic_rows, 0) AS synthetic_rows, coalesce(real_rows, 0) AS real_rows,
       synthetic_rows / clean_rows AS synthetic_share, real_rows / clean_rows AS real_share
FROM raw LEFT JOIN clean USING (delivery_date)
