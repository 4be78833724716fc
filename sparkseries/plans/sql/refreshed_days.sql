WITH stored AS (
  SELECT tsuid, ts_ms, max(value) AS value FROM points GROUP BY ALL
), batch AS (
  SELECT s.tsuid, b.ts_ms, arg_max(b.value, struct_pack(seq := b.seq, value := b.value)) AS value
  FROM point_batch b JOIN series s USING (fid) WHERE b.ts_ms >= 0 AND b.value IS NOT NULL GROUP BY ALL
), merged AS (
  SELECT ts_ms // 86400000 AS day, CASE WHEN b.tsuid IS NULL THEN s.value ELSE b.value END AS value,
         b.tsuid IS NOT NULL AND s.tsuid IS NULL AS added, b.tsuid IS NOT NULL AND s.tsuid IS NOT NULL AS replaced
  FROM stored s FULL JOIN batch b USING (tsuid, ts_ms)
)
SELECT day * 86400000 AS day_ms, count(*) AS nb_points, count(*) FILTER (added) AS nb_added,
       count(*) FILTER (replaced) AS nb_replaced,
       min(CASE WHEN value::VARCHAR <> 'nan' THEN value END) AS min_value,
       max(CASE WHEN value::VARCHAR <> 'nan' THEN value END) AS max_value
FROM merged GROUP BY day HAVING bool_or(added OR replaced)
