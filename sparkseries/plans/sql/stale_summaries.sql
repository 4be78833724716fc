WITH entries AS (
  SELECT tsuid, name, trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v FROM metadata),
stored AS (
  SELECT tsuid, max(n) FILTER (name = 'sys_start_date') AS s, max(n) FILTER (name = 'sys_end_date') AS e,
         max(n) FILTER (name = 'qual_nb_points') AS c
  FROM (SELECT tsuid, name, CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS n FROM entries)
  GROUP BY tsuid),
times AS (SELECT DISTINCT tsuid, ts_ms FROM points WHERE tsuid IN (SELECT tsuid FROM series)),
compared AS (
  SELECT tsuid, s, e, c, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS nb_points,
         count(*) FILTER (s IS NULL OR e IS NULL OR ts_ms < s OR ts_ms > e) AS nb_missed
  FROM times LEFT JOIN stored USING (tsuid) GROUP BY ALL)
SELECT * FROM compared
WHERE s IS DISTINCT FROM start_ms OR e IS DISTINCT FROM end_ms OR c IS DISTINCT FROM nb_points
