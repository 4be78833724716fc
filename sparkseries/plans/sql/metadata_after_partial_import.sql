WITH accepted AS (
  SELECT b.*, coalesce(s.tsuid, md5(b.fid)) AS tsuid, s.tsuid IS NULL AS is_new
  FROM point_batch b LEFT JOIN series s USING (fid)
  WHERE length(b.fid) >= 3 AND NOT contains(b.fid, ' ') AND b.ts_ms >= 0 AND b.value IS NOT NULL),
parents AS (
  SELECT a.tsuid, arg_min(s.tsuid, a.parent_fid) AS parent
  FROM accepted a JOIN series s ON s.fid = a.parent_fid GROUP BY a.tsuid),
held AS (
  SELECT tsuid, min(ts_ms) AS s, max(ts_ms) AS e, count(DISTINCT ts_ms) AS n
  FROM (SELECT tsuid, ts_ms FROM accepted UNION ALL SELECT tsuid, ts_ms FROM points)
  WHERE tsuid IN (SELECT tsuid FROM accepted WHERE is_new) GROUP BY tsuid),
entries AS (
  SELECT p.tsuid, m.name, m.value, m.dtype FROM parents p JOIN metadata m ON m.tsuid = p.parent
  WHERE NOT (starts_with(m.name, 'qual') OR starts_with(m.name, 'sys_') OR starts_with(m.name, 'funcId'))
  UNION ALL SELECT tsuid, 'sys_start_date', s::VARCHAR, 'date' FROM held
  UNION ALL SELECT tsuid, 'sys_end_date', e::VARCHAR, 'date' FROM held
  UNION ALL SELECT tsuid, 'qual_nb_points', n::VARCHAR, 'number' FROM held)
SELECT tsuid, name, coalesce(x.value, m.value) AS value, coalesce(m.dtype, x.dtype) AS dtype
FROM metadata m FULL JOIN entries x USING (tsuid, name)
