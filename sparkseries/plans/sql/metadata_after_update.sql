WITH ok AS (
  SELECT * FROM md_import
  WHERE tsuid IS NOT NULL AND length(tsuid) > 0 AND name IS NOT NULL AND length(name) > 0
    AND value IS NOT NULL AND length(value) > 0),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY tsuid, name ORDER BY line DESC) = 1)
SELECT m.tsuid, m.name, coalesce(l.value, m.value) AS value, m.dtype
FROM metadata m LEFT JOIN latest l ON l.tsuid = m.tsuid AND l.name = m.name
