WITH parents AS (SELECT DISTINCT parent_fid AS fid FROM point_batch WHERE parent_fid IS NOT NULL),
candidates AS (SELECT tsuid, fid, metric FROM series WHERE fid IN (SELECT fid FROM parents)),
heads AS (
  SELECT m.dataset, s.metric FROM members m JOIN series s ON s.tsuid = m.tsuid WHERE m.pos = 0),
additions AS (SELECT h.dataset, c.tsuid, c.fid FROM heads h JOIN candidates c ON c.metric = h.metric),
sizes AS (SELECT dataset, count(*) AS n FROM members GROUP BY dataset)
SELECT dataset, pos, tsuid FROM members
UNION ALL
SELECT a.dataset, (coalesce(sz.n, 0) + row_number() OVER (PARTITION BY a.dataset ORDER BY a.fid, a.tsuid) - 1)::BIGINT, a.tsuid
FROM additions a LEFT JOIN sizes sz ON sz.dataset = a.dataset
