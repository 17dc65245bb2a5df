-- All clicks of the busiest session (ties to the smallest id) in click order.
WITH picked AS (
    SELECT session_id FROM web_events WHERE session_id IS NOT NULL
    GROUP BY session_id ORDER BY count(*) DESC, session_id ASC LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY sequence_number ASC NULLS LAST, id ASC NULLS FIRST, created_at ASC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, ip_address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, postal_code ASC NULLS FIRST, browser ASC NULLS FIRST, traffic_source ASC NULLS FIRST, uri ASC NULLS FIRST, event_type ASC NULLS FIRST, delivery_date ASC NULLS FIRST, source_file ASC NULLS FIRST) AS INTEGER) AS trace_position, *
FROM web_events WHERE session_id = (SELECT session_id FROM picked)
