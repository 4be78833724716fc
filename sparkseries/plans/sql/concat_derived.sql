WITH pairs AS (
  SELECT DISTINCT parent_fid, fid AS child FROM point_batch WHERE parent_fid IS NOT NULL AND fid IS NOT NULL),
parents AS (SELECT pairs.parent_fid, pairs.child, s.tsuid AS ptsuid FROM pairs JOIN series s ON s.fid = pairs.parent_fid)
SELECT pa.ptsuid AS tsuid, pa.parent_fid AS fid, 'left' AS side, pa.ptsuid AS src_id, p.ts_ms, p.value
FROM parents pa JOIN points p ON p.tsuid = pa.ptsuid
UNION ALL
SELECT pa.ptsuid, pa.parent_fid, 'right', pa.child, b.ts_ms, b.value
FROM parents pa JOIN point_batch b ON b.fid = pa.child
WHERE b.ts_ms >= 0 AND b.value IS NOT NULL
