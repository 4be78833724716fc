SELECT m.dataset, CAST(year(make_timestamp(p.ts_ms * 1000)) AS INTEGER) AS year, s.metric, count(*) AS nb_points
FROM (SELECT DISTINCT dataset, tsuid FROM members) m
JOIN (SELECT DISTINCT tsuid, ts_ms FROM points) p USING (tsuid)
LEFT JOIN series s USING (tsuid) GROUP BY ALL
