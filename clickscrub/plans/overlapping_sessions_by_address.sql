WITH s AS (
  SELECT ip_address, session_id, min(created_at) AS a, max(created_at) AS b
  FROM web_events
  WHERE ip_address IS NOT NULL AND session_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY ALL
), pairs AS (
  SELECT x.ip_address, x.session_id,
         count(*) FILTER (y.session_id < x.session_id) AS pairs,
         count(*) FILTER (y.a <= x.a AND y.b >= x.a) AS open
  FROM s x JOIN s y ON x.ip_address = y.ip_address AND x.a <= y.b AND y.a <= x.b
  GROUP BY ALL
)
SELECT ip_address, count(*) AS sessions, CAST(sum(pairs) AS BIGINT) AS overlapping_pairs, max(open) AS most_at_once
FROM pairs GROUP BY ip_address
