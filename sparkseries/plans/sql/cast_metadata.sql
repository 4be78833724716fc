WITH t AS (
  SELECT tsuid, name, dtype, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM metadata),
p AS (
  SELECT *,
         CASE WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE) END AS d,
         CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS i
  FROM t)
SELECT tsuid, name, dtype, value AS value_string,
       CASE WHEN dtype = 'number' THEN d END AS value_double,
       CASE WHEN dtype = 'number' THEN coalesce(i,
            CASE WHEN d = floor(d) AND d >= -9.223372036854775807e18 AND d < 9.223372036854775807e18 THEN d::BIGINT END) END
         AS value_long,
       CASE WHEN dtype = 'date' THEN i END AS value_date_ms
FROM p
