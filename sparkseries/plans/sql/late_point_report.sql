WITH ok AS (
  SELECT *, epoch_us(recv_ts) // 1000 AS recv_ms FROM point_batch
  WHERE fid IS NOT NULL AND length(fid) >= 3 AND NOT contains(fid, ' ') AND ts_ms >= 0 AND value IS NOT NULL),
reg AS (
  SELECT s.fid, st.start_ms FROM series s
  LEFT JOIN (SELECT tsuid, min(ts_ms) AS start_ms FROM points GROUP BY tsuid) st ON st.tsuid = s.tsuid)
SELECT ok.fid, ok.ts_ms, ok.seq, ok.recv_ms - ok.ts_ms AS delay_ms,
       coalesce(ok.ts_ms < reg.start_ms, false) AS before_start
FROM ok JOIN reg ON reg.fid = ok.fid
WHERE ok.recv_ms - ok.ts_ms > 3600000 OR coalesce(ok.ts_ms < reg.start_ms, false)
