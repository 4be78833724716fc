WITH chosen AS (
  SELECT dataset FROM members GROUP BY dataset ORDER BY count(*) DESC, dataset LIMIT 1),
ids AS (SELECT DISTINCT tsuid FROM members WHERE dataset IN (SELECT dataset FROM chosen)),
one AS (
  SELECT tsuid, ts_ms, max(value) AS v FROM points WHERE tsuid IN (SELECT tsuid FROM ids) GROUP BY tsuid, ts_ms),
paired AS (
  SELECT tsuid, ts_ms, v,
         lead(ts_ms) OVER (PARTITION BY tsuid ORDER BY ts_ms) AS t2,
         lead(v) OVER (PARTITION BY tsuid ORDER BY ts_ms) AS v2
  FROM one)
SELECT tsuid, ts_ms, (v2 - v) / (t2 - ts_ms) AS slope FROM paired WHERE t2 IS NOT NULL
