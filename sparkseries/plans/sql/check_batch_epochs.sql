SELECT fid, ts_ms, seq,
       (ts_ms IS NOT NULL AND ts_ms >= 0) AS valid,
       CASE WHEN ts_ms IS NULL OR ts_ms < 0 THEN 'bad_epoch' END AS reason
FROM point_batch
