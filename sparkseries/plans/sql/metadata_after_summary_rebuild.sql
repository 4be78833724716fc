WITH stats AS (
  SELECT tsuid, min(ts_ms) AS s, max(ts_ms) AS e, count(DISTINCT ts_ms) AS n
  FROM points WHERE tsuid IN (SELECT tsuid FROM series) GROUP BY tsuid),
entries AS (
  SELECT tsuid, 'sys_start_date' AS name, CAST(s AS VARCHAR) AS value, 'date' AS dtype FROM stats
  UNION ALL SELECT tsuid, 'sys_end_date', CAST(e AS VARCHAR), 'date' FROM stats
  UNION ALL SELECT tsuid, 'qual_nb_points', CAST(n AS VARCHAR), 'number' FROM stats)
SELECT coalesce(m.tsuid, x.tsuid) AS tsuid, coalesce(m.name, x.name) AS name,
       coalesce(x.value, m.value) AS value, coalesce(m.dtype, x.dtype, 'string') AS dtype
FROM metadata m FULL OUTER JOIN entries x ON x.tsuid = m.tsuid AND x.name = m.name
