WITH candidates AS (
  SELECT * FROM point_batch WHERE fid IS NOT NULL AND length(fid) >= 3 AND NOT contains(fid, ' ')),
fresh AS (SELECT * FROM candidates WHERE fid NOT IN (SELECT fid FROM series)),
per_fid AS (
  SELECT fid,
         arg_max(metric, seq) FILTER (WHERE metric IS NOT NULL) AS m,
         arg_max(tags, seq) FILTER (WHERE tags IS NOT NULL AND cardinality(tags) > 0) AS t
  FROM fresh GROUP BY fid)
SELECT tsuid, fid, metric, tags FROM series
UNION ALL
SELECT md5(fid), fid, coalesce(m, fid), coalesce(t, MAP {}::MAP(VARCHAR, VARCHAR)) FROM per_fid
