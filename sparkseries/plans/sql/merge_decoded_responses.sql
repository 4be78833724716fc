WITH docs AS (
  SELECT req_id, tsuid, json_extract(body, '$[0].dps') AS dps
  FROM dps_responses
  WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
objs AS (SELECT req_id, tsuid, dps FROM docs WHERE dps IS NOT NULL AND json_type(dps) = 'OBJECT'),
keys AS (SELECT req_id, tsuid, dps, unnest(json_keys(dps)) AS k FROM objs),
digits AS (SELECT * FROM keys WHERE regexp_matches(k, '^[0-9]+$')),
decoded AS (
  SELECT req_id, tsuid, TRY_CAST(k AS BIGINT) AS ts_ms,
         TRY_CAST(json_extract_string(dps, '$."' || k || '"') AS DOUBLE) AS value
  FROM digits),
both_sides AS (
  SELECT tsuid, ts_ms, value, (-9223372036854775807 - 1)::BIGINT AS o FROM points
  UNION ALL
  SELECT tsuid, ts_ms, value, req_id FROM decoded WHERE ts_ms IS NOT NULL AND value IS NOT NULL),
ranked AS (SELECT tsuid, ts_ms, o, max(value) AS v FROM both_sides GROUP BY ALL)
SELECT tsuid, ts_ms, arg_max(v, o) AS value FROM ranked GROUP BY tsuid, ts_ms
