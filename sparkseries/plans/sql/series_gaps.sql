WITH steps AS (
  SELECT tsuid, ts_ms, lead(ts_ms) OVER (PARTITION BY tsuid ORDER BY ts_ms) AS next_ms
  FROM (SELECT DISTINCT tsuid, ts_ms FROM points)),
usual AS (
  SELECT tsuid, next_ms - ts_ms AS step_ms FROM steps WHERE next_ms IS NOT NULL GROUP BY tsuid, next_ms - ts_ms
  QUALIFY row_number() OVER (PARTITION BY tsuid ORDER BY count(*) DESC, next_ms - ts_ms) = 1)
SELECT tsuid, ts_ms AS gap_start_ms, next_ms AS gap_end_ms, step_ms, (next_ms - ts_ms) // step_ms - 1 AS nb_missing
FROM steps JOIN usual USING (tsuid) WHERE next_ms - ts_ms >= 2 * step_ms
