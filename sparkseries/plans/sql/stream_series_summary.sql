SELECT fid, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(DISTINCT ts_ms)::BIGINT AS nb_points,
       max(recv_ts) AS last_recv
FROM point_batch
WHERE fid IS NOT NULL AND length(fid) >= 3 AND NOT contains(fid, ' ') AND ts_ms >= 0 AND value IS NOT NULL
GROUP BY fid
