WITH ok AS (
  SELECT * FROM md_import
  WHERE tsuid IS NOT NULL AND length(tsuid) > 0 AND name IS NOT NULL AND length(name) > 0
    AND value IS NOT NULL AND length(value) > 0
    AND (dtype IS NULL OR dtype IN ('string', 'number', 'date', 'complex'))),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY tsuid, name ORDER BY line DESC) = 1)
SELECT tsuid, name, value, dtype FROM metadata
UNION ALL
SELECT l.tsuid, l.name, l.value, coalesce(l.dtype, 'string')
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM metadata m WHERE m.tsuid = l.tsuid AND m.name = l.name)
