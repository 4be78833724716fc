WITH m AS (SELECT DISTINCT dataset, tsuid FROM members),
per_year AS (
  SELECT tsuid, year(epoch_ms(ts_ms))::INTEGER AS y, count(DISTINCT ts_ms) AS n FROM points GROUP BY ALL)
SELECT m.dataset, py.y AS year, count(*)::BIGINT AS nb_series, sum(py.n)::BIGINT AS nb_points
FROM m JOIN per_year py ON py.tsuid = m.tsuid
GROUP BY ALL
