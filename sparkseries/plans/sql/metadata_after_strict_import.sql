WITH lines AS (
  SELECT *, coalesce(tsuid, '') = '' OR coalesce(name, '') = '' OR coalesce(value, '') = ''
         OR coalesce(dtype NOT IN ('string', 'number', 'date', 'complex'), false) AS bad
  FROM md_import),
good AS (
  SELECT * FROM lines WHERE NOT bad AND tsuid NOT IN (SELECT tsuid FROM lines WHERE bad AND tsuid IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY tsuid, name ORDER BY line DESC) = 1)
SELECT tsuid, name, coalesce(g.value, m.value) AS value, coalesce(m.dtype, g.dtype, 'string') AS dtype
FROM metadata m FULL JOIN good g USING (tsuid, name)
