WITH stats AS (
  SELECT tsuid, min(ts_ms) AS s, max(ts_ms) AS e, count(DISTINCT ts_ms) AS n FROM points GROUP BY tsuid)
SELECT tsuid, 'sys_start_date' AS name, CAST(s AS VARCHAR) AS value, 'date' AS dtype FROM stats
UNION ALL SELECT tsuid, 'sys_end_date', CAST(e AS VARCHAR), 'date' FROM stats
UNION ALL SELECT tsuid, 'qual_nb_points', CAST(n AS VARCHAR), 'number' FROM stats
