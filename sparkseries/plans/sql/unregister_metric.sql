SELECT tsuid, fid, metric, tags FROM series
WHERE tsuid NOT IN (SELECT tsuid FROM series WHERE metric = 'ROLL')
