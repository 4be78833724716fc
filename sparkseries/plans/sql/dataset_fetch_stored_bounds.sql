WITH trimmed AS (
  SELECT tsuid, name, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t
  FROM metadata
  WHERE name IN ('sys_start_date', 'sys_end_date') AND dtype IN ('date', 'number')),
parsed AS (
  SELECT tsuid, name, CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS v
  FROM trimmed),
bounds AS (
  SELECT tsuid,
         max(CASE WHEN name = 'sys_start_date' THEN v END) AS sd,
         max(CASE WHEN name = 'sys_end_date' THEN v END) AS ed
  FROM parsed GROUP BY tsuid),
pairs AS (
  SELECT DISTINCT m.dataset, m.tsuid FROM members m
  WHERE m.dataset IN (SELECT name FROM datasets)),
pts AS (
  SELECT DISTINCT p.tsuid, p.ts_ms, p.value
  FROM points p JOIN bounds b ON p.tsuid = b.tsuid
  WHERE b.sd IS NOT NULL AND b.ed IS NOT NULL AND p.ts_ms BETWEEN b.sd AND b.ed)
SELECT pr.dataset, s.tsuid, s.fid, pts.ts_ms, pts.value
FROM pts JOIN pairs pr ON pr.tsuid = pts.tsuid JOIN series s ON s.tsuid = pts.tsuid
