WITH pts AS (SELECT DISTINCT tsuid, ts_ms, value FROM points WHERE CAST(value AS VARCHAR) <> 'nan')
SELECT tsuid, (floor(ts_ms / 3600000) * 3600000)::BIGINT AS bucket_ms,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*)::BIGINT AS nb_points
FROM pts
GROUP BY ALL
