WITH chosen AS (
  SELECT dataset FROM members GROUP BY dataset ORDER BY count(*) DESC, dataset LIMIT 1),
ids AS (
  SELECT DISTINCT tsuid FROM members
  WHERE dataset IN (SELECT dataset FROM chosen) AND dataset IN (SELECT name FROM datasets)),
pts AS (
  SELECT DISTINCT tsuid, ts_ms, value FROM points
  WHERE tsuid IN (SELECT tsuid FROM ids) AND ts_ms BETWEEN 1672531200000 AND 1704067199999)
SELECT p.tsuid, s.fid, p.ts_ms, p.value FROM pts p LEFT JOIN series s ON s.tsuid = p.tsuid
