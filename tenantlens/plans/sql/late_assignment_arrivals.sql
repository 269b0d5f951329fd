WITH per_seq AS (
  SELECT fetch_seq, max(fetched_at) AS seq_fetched_at FROM assignment_rows GROUP BY fetch_seq
),
marks AS (
  SELECT fetch_seq,
         max(seq_fetched_at) OVER (ORDER BY fetch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_at
  FROM per_seq
)
SELECT r.fetch_seq, r.connection_role_assignment_id, r.fetched_at, m.watermark_at,
       (epoch_us(m.watermark_at) - epoch_us(r.fetched_at)) / 1000000.0 AS lateness_seconds
FROM assignment_rows r JOIN marks m ON r.fetch_seq = m.fetch_seq
WHERE r.fetched_at < m.watermark_at
