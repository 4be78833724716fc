SELECT k.fid, s.tsuid
FROM (SELECT DISTINCT fid FROM point_batch WHERE fid IS NOT NULL) k
LEFT JOIN series s ON s.fid = k.fid
