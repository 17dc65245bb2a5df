-- One row per (id, user_id) over all deliveries: earliest created_at, then smallest other columns.
SELECT * FROM web_events
QUALIFY row_number() OVER (
    PARTITION BY id, user_id
    ORDER BY created_at ASC NULLS LAST, sequence_number NULLS FIRST, session_id NULLS FIRST,
             ip_address NULLS FIRST, city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST,
             browser NULLS FIRST, traffic_source NULLS FIRST, uri NULLS FIRST, event_type NULLS FIRST,
             delivery_date NULLS FIRST, source_file NULLS FIRST) = 1
