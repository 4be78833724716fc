WITH docs AS (
  SELECT req_id, tsuid, json_extract(body, '$[0].dps') AS dps
  FROM dps_responses
  WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
objs AS (SELECT req_id, tsuid, dps FROM docs WHERE dps IS NOT NULL AND json_type(dps) = 'OBJECT'),
keys AS (SELECT req_id, tsuid, dps, unnest(json_keys(dps)) AS k FROM objs),
digits AS (SELECT * FROM keys WHERE regexp_matches(k, '^[0-9]+$')),
pts AS (
  SELECT req_id, tsuid, TRY_CAST(k AS BIGINT) AS ts_ms,
         TRY_CAST(json_extract_string(dps, '$."' || k || '"') AS DOUBLE) AS value
  FROM digits)
SELECT req_id, any_value(tsuid) AS tsuid, ts_ms, max(value) AS value
FROM pts WHERE ts_ms IS NOT NULL AND value IS NOT NULL
GROUP BY req_id, ts_ms
