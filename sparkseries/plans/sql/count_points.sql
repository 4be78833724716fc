SELECT s.tsuid, coalesce(c.n, 0)::BIGINT AS nb_points
FROM series s
LEFT JOIN (SELECT tsuid, count(DISTINCT ts_ms) AS n FROM points GROUP BY tsuid) c ON c.tsuid = s.tsuid
