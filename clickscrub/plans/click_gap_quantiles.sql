WITH clicks AS (SELECT DISTINCT * FROM web_events WHERE session_id IS NOT NULL AND created_at IS NOT NULL),
gaps AS (SELECT epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY session_id ORDER BY created_at) AS gap FROM clicks),
placed AS (SELECT gap, row_number() OVER (ORDER BY gap) AS place, count(*) OVER () AS n FROM gaps WHERE gap IS NOT NULL)
SELECT CAST(p AS INT) AS percent, max(gap) AS gap_micros
FROM (VALUES (50), (90), (99), (100)) t(p) LEFT JOIN placed ON place = (p * n + 99) // 100
GROUP BY p
