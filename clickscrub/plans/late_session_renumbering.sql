-- Sessions whose synthetic id differs between a date without its last file and the whole date.
WITH last_files AS (SELECT delivery_date, max(source_file) AS last_file FROM web_events GROUP BY delivery_date),
batch AS (SELECT 'new' AS version, delivery_date, user_id, session_id FROM web_events
          UNION ALL
          SELECT 'old', delivery_date, user_id, session_id FROM web_events JOIN last_files USING (delivery_date) WHERE source_file <> last_file),
per_user AS (SELECT version, delivery_date, user_id, count(DISTINCT session_id) AS sessions FROM batch WHERE user_id IS NOT NULL GROUP BY ALL),
k AS (SELECT version, delivery_date, greatest(CAST(round_even(avg(sessions), 0) AS BIGINT), 1) AS k FROM per_user GROUP BY ALL),
ranked AS (SELECT version, delivery_date, session_id, row_number() OVER (PARTITION BY version, delivery_date ORDER BY session_id) AS session_rank
           FROM (SELECT DISTINCT version, delivery_date, session_id FROM batch WHERE user_id IS NULL AND session_id IS NOT NULL)),
ids AS (SELECT version, delivery_date, session_id,
               'fake_id_' || CAST((session_rank - 1) // coalesce(k, 1) + 1 AS VARCHAR) || '_' || strftime(delivery_date + 1, '%Y-%m-%d') AS synthetic_user_id
        FROM ranked LEFT JOIN k USING (version, delivery_date))
SELECT o.delivery_date AS batch_date, o.session_id, o.synthetic_user_id AS old_synthetic_user_id, n.synthetic_user_id AS new_synthetic_user_id
FROM ids o JOIN ids n ON o.delivery_date = n.delivery_date AND o.session_id = n.session_id
WHERE o.version = 'old' AND n.version = 'new' AND o.synthetic_user_id <> n.synthetic_user_id
