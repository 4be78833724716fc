WITH judged AS (
  SELECT line, dtype,
         CASE WHEN tsuid IS NULL OR length(tsuid) = 0 THEN 'empty_tsuid'
              WHEN name IS NULL OR length(name) = 0 THEN 'empty_name'
              WHEN value IS NULL OR length(value) = 0 THEN 'empty_value'
              WHEN dtype IS NOT NULL AND dtype NOT IN ('string', 'number', 'date', 'complex') THEN 'bad_dtype'
         END AS reason
  FROM md_import)
SELECT line, reason IS NULL AS accepted, reason, coalesce(dtype, 'string') AS dtype_out FROM judged
