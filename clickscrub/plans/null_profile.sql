-- NULL count of every column of the click table.
SELECT position, column_name, null_count FROM (
SELECT 1 AS position, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 2 AS position, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 3 AS position, 'sequence_number' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sequence_number IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 4 AS position, 'session_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE session_id IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 5 AS position, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 6 AS position, 'ip_address' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ip_address IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 7 AS position, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 8 AS position, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 9 AS position, 'postal_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE postal_code IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 10 AS position, 'browser' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE browser IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 11 AS position, 'traffic_source' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE traffic_source IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 12 AS position, 'uri' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE uri IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 13 AS position, 'event_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE event_type IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 14 AS position, 'delivery_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE delivery_date IS NULL) AS null_count FROM web_events
UNION ALL
SELECT 15 AS position, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count FROM web_events
)
