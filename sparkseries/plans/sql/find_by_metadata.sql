WITH wanted(name, text, num) AS (
  VALUES ('frequency', '1', 1.0), ('frequency', '2', 2.0), ('flight_phase', '8', 8.0)),
entries AS (
  SELECT m.tsuid, m.name, m.value, m.dtype, regexp_replace(m.value, '^\s+|\s+$', '', 'g') AS t
  FROM metadata m),
hits AS (
  SELECT DISTINCT e.tsuid, e.name
  FROM entries e JOIN wanted w ON e.name = w.name
  WHERE CASE WHEN e.dtype IN ('number', 'date')
             THEN (CASE WHEN regexp_matches(e.t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                        THEN TRY_CAST(e.t AS DOUBLE) END) = w.num
             ELSE e.value = w.text END),
matched AS (SELECT tsuid FROM hits GROUP BY tsuid HAVING count(*) = 2)
SELECT matched.tsuid, s.fid FROM matched LEFT JOIN series s ON s.tsuid = matched.tsuid
