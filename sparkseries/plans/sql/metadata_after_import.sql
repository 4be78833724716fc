WITH ok AS (
  SELECT * FROM md_import
  WHERE tsuid IS NOT NULL AND length(tsuid) > 0 AND name IS NOT NULL AND length(name) > 0
    AND value IS NOT NULL AND length(value) > 0
    AND (dtype IS NULL OR dtype IN ('string', 'number', 'date', 'complex'))),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY tsuid, name ORDER BY line DESC) = 1)
SELECT coalesce(m.tsuid, l.tsuid) AS tsuid, coalesce(m.name, l.name) AS name,
       coalesce(l.value, m.value) AS value, coalesce(m.dtype, l.dtype, 'string') AS dtype
FROM metadata m FULL OUTER JOIN latest l ON l.tsuid = m.tsuid AND l.name = m.name
