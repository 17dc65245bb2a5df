-- Per delivered file: header check, data lines, wrong field counts, bad values, disallowed values.
WITH split AS (
    SELECT delivery_date, source_file, line_no, line,
           regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,]*)', 1) AS raw
    FROM event_lines
),
fields AS (
    SELECT *, len(raw) AS n, list_transform(raw, lambda x: nullif(replace(x, '"', ''), '')) AS v FROM split
),
flags AS (
    SELECT delivery_date, source_file, line_no, line, n = 13 AS thirteen,
           (v[1] IS NOT NULL AND NOT coalesce(regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL, false))
           OR (v[3] IS NOT NULL AND NOT coalesce(regexp_full_match(v[3], '[+-]?[0-9]+') AND TRY_CAST(v[3] AS INTEGER) IS NOT NULL, false))
           OR (v[5] IS NOT NULL AND NOT coalesce(regexp_full_match(v[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                                                 AND try_strptime(substr(v[5], 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_value,
           (v[11] IS NOT NULL AND v[11] NOT IN ('Organic', 'YouTube', 'Email', 'Adwords', 'Facebook'))
           OR (v[13] IS NOT NULL AND v[13] NOT IN ('cancel', 'purchase', 'cart', 'department', 'home', 'product')) AS disallowed
    FROM fields
)
SELECT delivery_date, source_file,
       coalesce(bool_or(line_no = 1 AND line = 'id,user_id,sequence_number,session_id,created_at,ip_address,city,state,postal_code,browser,traffic_source,uri,event_type'), false) AS header_ok,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND NOT thirteen) AS wrong_field_count,
       count(*) FILTER (WHERE line_no > 1 AND thirteen AND bad_value) AS bad_values,
       count(*) FILTER (WHERE line_no > 1 AND thirteen AND disallowed) AS disallowed_values
FROM flags GROUP BY delivery_date, source_file
