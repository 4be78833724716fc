SELECT 'points' AS source, tsuid AS ref, count(*)::BIGINT AS nb_rows FROM points
WHERE tsuid NOT IN (SELECT tsuid FROM series) GROUP BY tsuid
UNION ALL
SELECT 'metadata', tsuid, count(*) FROM metadata WHERE tsuid NOT IN (SELECT tsuid FROM series) GROUP BY tsuid
UNION ALL
SELECT 'members', tsuid, count(*) FROM members WHERE tsuid NOT IN (SELECT tsuid FROM series) GROUP BY tsuid
UNION ALL
SELECT 'members_dataset', dataset, count(*) FROM members WHERE dataset NOT IN (SELECT name FROM datasets) GROUP BY dataset
