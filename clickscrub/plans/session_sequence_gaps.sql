-- Sessions whose sequence numbers are not exactly 1..m over their distinct rows.
WITH rows AS (SELECT DISTINCT * FROM web_events WHERE session_id IS NOT NULL),
stats AS (
    SELECT session_id, count(*) AS clicks, min(sequence_number) AS min_seq, max(sequence_number) AS max_seq,
           count(DISTINCT sequence_number) AS distinct_seq, count(*) FILTER (WHERE sequence_number IS NULL) AS null_seq
    FROM rows GROUP BY session_id
)
SELECT * FROM stats
WHERE NOT coalesce(null_seq = 0 AND min_seq = 1 AND max_seq = clicks AND distinct_seq = clicks, false)
