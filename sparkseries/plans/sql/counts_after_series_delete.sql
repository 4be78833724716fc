WITH wanted AS (SELECT DISTINCT tsuid FROM series WHERE metric = 'FLAP_POS'),
gone AS (SELECT tsuid FROM wanted WHERE tsuid NOT IN (SELECT tsuid FROM members)),
ids AS (
  SELECT tsuid FROM series UNION SELECT tsuid FROM points UNION SELECT tsuid FROM metadata),
remaining AS (SELECT tsuid FROM ids WHERE tsuid NOT IN (SELECT tsuid FROM gone))
SELECT r.tsuid, coalesce(p.n, 0)::BIGINT AS nb_points, coalesce(m.n, 0)::BIGINT AS nb_metadata
FROM remaining r
LEFT JOIN (SELECT tsuid, count(DISTINCT ts_ms) AS n FROM points GROUP BY tsuid) p ON p.tsuid = r.tsuid
LEFT JOIN (SELECT tsuid, count(*) AS n FROM metadata GROUP BY tsuid) m ON m.tsuid = r.tsuid
