WITH names AS (SELECT DISTINCT fid FROM point_batch),
judged AS (
  SELECT fid,
         CASE WHEN fid IS NULL THEN 'missing'
              WHEN length(fid) < 3 THEN 'too_short'
              WHEN contains(fid, ' ') THEN 'space' END AS reason
  FROM names)
SELECT fid, reason IS NULL AS accepted, reason FROM judged
