WITH gone AS (SELECT name FROM datasets WHERE starts_with(name, 'drift_')),
members_after AS (SELECT * FROM members WHERE dataset NOT IN (SELECT name FROM gone)),
former AS (SELECT DISTINCT tsuid FROM members WHERE dataset IN (SELECT name FROM gone)),
erased AS (SELECT tsuid FROM former WHERE tsuid NOT IN (SELECT tsuid FROM members_after)),
kept AS (SELECT * FROM series WHERE tsuid NOT IN (SELECT tsuid FROM erased))
SELECT k.tsuid, k.fid, coalesce(p.n, 0)::BIGINT AS nb_points, coalesce(m.n, 0)::BIGINT AS nb_metadata
FROM kept k
LEFT JOIN (SELECT tsuid, count(DISTINCT ts_ms) AS n FROM points GROUP BY tsuid) p ON p.tsuid = k.tsuid
LEFT JOIN (SELECT tsuid, count(*) AS n FROM metadata GROUP BY tsuid) m ON m.tsuid = k.tsuid
