SELECT DISTINCT tsuid, ts_ms, value
FROM points
WHERE tsuid IN (SELECT tsuid FROM series WHERE metric = 'EGT')
  AND ts_ms BETWEEN 1688169600000 AND 1690847999999
