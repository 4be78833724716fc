WITH valid AS (
  SELECT fid, ts_ms, epoch_ms(recv_ts) // 86400000 AS day FROM point_batch
  WHERE length(fid) >= 3 AND NOT contains(fid, ' ') AND ts_ms >= 0 AND value IS NOT NULL),
days AS (SELECT DISTINCT fid, day FROM valid),
seen AS (SELECT fid, ts_ms, min(day) AS day FROM valid GROUP BY fid, ts_ms)
SELECT d.fid, d.day * 86400000 AS day_ms, min(s.ts_ms) AS first_ms, max(s.ts_ms) AS last_ms,
       count(*) AS nb_points, count(*) FILTER (s.day = d.day) AS nb_new
FROM days d JOIN seen s ON s.fid = d.fid AND s.day <= d.day GROUP BY d.fid, d.day
