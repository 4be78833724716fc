WITH edits AS (SELECT DISTINCT * FROM md_changes),
kept AS (SELECT * FROM edits WHERE deleted OR (value IS NOT NULL AND length(value) > 0)),
last AS (
  SELECT tsuid, name,
         arg_max({'d': deleted, 'v': value}, seq) AS l,
         arg_max(dtype, seq) FILTER (WHERE dtype IS NOT NULL) AS dt
  FROM kept GROUP BY tsuid, name)
SELECT tsuid, name,
       CASE WHEN l.d THEN 'delete' ELSE 'set' END AS action,
       CASE WHEN NOT l.d THEN l.v END AS value,
       CASE WHEN NOT l.d THEN coalesce(dt, 'string') END AS dtype
FROM last
