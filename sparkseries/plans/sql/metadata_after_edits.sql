WITH edits AS (SELECT DISTINCT * FROM md_changes),
kept AS (SELECT * FROM edits WHERE deleted OR (value IS NOT NULL AND length(value) > 0)),
last AS (
  SELECT tsuid, name,
         arg_max({'d': deleted, 'v': value}, seq) AS l,
         arg_max(dtype, seq) FILTER (WHERE dtype IS NOT NULL) AS dt
  FROM kept GROUP BY tsuid, name),
sets AS (SELECT tsuid, name, l.v AS value, coalesce(dt, 'string') AS dtype FROM last WHERE NOT l.d),
deletes AS (SELECT tsuid, name FROM last WHERE l.d),
survivors AS (
  SELECT * FROM metadata m
  WHERE NOT EXISTS (SELECT 1 FROM deletes d WHERE d.tsuid = m.tsuid AND d.name = m.name))
SELECT coalesce(m.tsuid, s.tsuid) AS tsuid, coalesce(m.name, s.name) AS name,
       coalesce(s.value, m.value) AS value, coalesce(m.dtype, s.dtype, 'string') AS dtype
FROM survivors m FULL OUTER JOIN sets s ON s.tsuid = m.tsuid AND s.name = m.name
