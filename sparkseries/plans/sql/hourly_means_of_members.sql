WITH parents AS (
  SELECT tsuid, fid || '_hourly' AS fid FROM series
  WHERE tsuid IN (SELECT tsuid FROM members WHERE dataset IN (SELECT name FROM datasets))
    AND fid || '_hourly' NOT IN (SELECT fid FROM series))
SELECT md5(fid) AS tsuid, fid, tsuid AS parent_tsuid, ts_ms // 3600000 * 3600000 AS ts_ms, avg(value) AS value
FROM (SELECT DISTINCT tsuid, ts_ms, value FROM points WHERE value::VARCHAR <> 'nan') JOIN parents USING (tsuid)
GROUP BY ALL
