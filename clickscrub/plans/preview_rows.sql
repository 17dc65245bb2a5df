-- The first 20 click rows by id, then the other columns, NULLs first.
SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS FIRST, user_id ASC NULLS FIRST, sequence_number ASC NULLS FIRST, session_id ASC NULLS FIRST, created_at ASC NULLS FIRST, ip_address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, postal_code ASC NULLS FIRST, browser ASC NULLS FIRST, traffic_source ASC NULLS FIRST, uri ASC NULLS FIRST, event_type ASC NULLS FIRST, delivery_date ASC NULLS FIRST, source_file ASC NULLS FIRST) AS INTEGER) AS preview_position, *
FROM web_events ORDER BY id ASC NULLS FIRST, user_id ASC NULLS FIRST, sequence_number ASC NULLS FIRST, session_id ASC NULLS FIRST, created_at ASC NULLS FIRST, ip_address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, postal_code ASC NULLS FIRST, browser ASC NULLS FIRST, traffic_source ASC NULLS FIRST, uri ASC NULLS FIRST, event_type ASC NULLS FIRST, delivery_date ASC NULLS FIRST, source_file ASC NULLS FIRST LIMIT 20
