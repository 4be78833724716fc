WITH s AS (
  SELECT *, (sd IS NOT NULL)::INT + (ed IS NOT NULL)::INT + (nb_points IS NOT NULL)::INT + (period IS NOT NULL)::INT AS given
  FROM gen_specs),
d AS (
  SELECT spec_id, fid, given,
         coalesce(sd, ed - nb_points * period) AS d_sd,
         CASE WHEN nb_points IS NOT NULL THEN nb_points
              WHEN period IS NOT NULL AND period <> 0 AND (ed - sd) % period = 0 THEN (ed - sd) // period END AS d_n,
         CASE WHEN period IS NOT NULL THEN period
              WHEN nb_points IS NOT NULL AND nb_points <> 0 AND (ed - sd) % nb_points = 0 THEN (ed - sd) // nb_points END AS d_p,
         coalesce(given = 4 AND ed <> sd + nb_points * period, false) AS disagree
  FROM s),
ok AS (
  SELECT * FROM d
  WHERE given >= 3 AND NOT disagree AND d_n IS NOT NULL AND d_p IS NOT NULL
    AND d_p > 0 AND d_n > 0 AND d_sd >= 0
    AND fid IS NOT NULL AND length(fid) >= 3 AND NOT contains(fid, ' ')),
chosen AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY fid ORDER BY spec_id) = 1),
idx AS (SELECT fid, d_sd, d_p, unnest(range(d_n)) AS i FROM chosen),
steps AS (
  SELECT fid, d_sd + i * d_p AS ts_ms, i,
         (('0x' || substr(md5('0:' || fid || ':' || CAST(i AS VARCHAR)), 1, 8))::BIGINT % 10000000) - 5000000 AS step
  FROM idx)
SELECT fid, ts_ms,
       CAST(sum(step) OVER (PARTITION BY fid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) / 1000000.0 AS value
FROM steps
