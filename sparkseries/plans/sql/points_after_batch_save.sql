WITH accepted AS (
  SELECT * FROM point_batch
  WHERE fid IS NOT NULL AND length(fid) >= 3 AND NOT contains(fid, ' ')
    AND ts_ms >= 0 AND value IS NOT NULL),
ids AS (
  SELECT fid, tsuid FROM series
  UNION ALL
  SELECT DISTINCT fid, md5(fid) FROM accepted WHERE fid NOT IN (SELECT fid FROM series)),
incoming AS (SELECT ids.tsuid, a.ts_ms, a.value, a.seq FROM accepted a JOIN ids ON ids.fid = a.fid),
both_sides AS (
  SELECT tsuid, ts_ms, value, (-9223372036854775807 - 1)::BIGINT AS o FROM points
  UNION ALL SELECT tsuid, ts_ms, value, seq FROM incoming),
ranked AS (SELECT tsuid, ts_ms, o, max(value) AS v FROM both_sides GROUP BY ALL)
SELECT tsuid, ts_ms, arg_max(v, o) AS value FROM ranked GROUP BY tsuid, ts_ms
