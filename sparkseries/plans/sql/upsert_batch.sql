WITH incoming AS (
  SELECT s.tsuid, b.ts_ms, b.value, b.seq
  FROM point_batch b JOIN series s ON s.fid = b.fid
  WHERE b.ts_ms >= 0 AND b.value IS NOT NULL),
both_sides AS (
  SELECT tsuid, ts_ms, value, (-9223372036854775807 - 1)::BIGINT AS o FROM points
  UNION ALL SELECT tsuid, ts_ms, value, seq FROM incoming),
ranked AS (SELECT tsuid, ts_ms, o, max(value) AS v FROM both_sides GROUP BY ALL)
SELECT tsuid, ts_ms, arg_max(v, o) AS value FROM ranked GROUP BY tsuid, ts_ms
