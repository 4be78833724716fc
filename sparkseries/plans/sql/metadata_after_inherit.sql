WITH pairs AS (
  SELECT DISTINCT fid, parent_fid FROM point_batch WHERE fid IS NOT NULL AND parent_fid IS NOT NULL),
resolved AS (
  SELECT DISTINCT coalesce(c.tsuid, md5(pairs.fid)) AS child, p.tsuid AS parent
  FROM pairs LEFT JOIN series c ON c.fid = pairs.fid JOIN series p ON p.fid = pairs.parent_fid),
copies AS (
  SELECT r.child AS tsuid, m.name, m.value, m.dtype, r.parent
  FROM resolved r JOIN metadata m ON m.tsuid = r.parent
  WHERE NOT (starts_with(m.name, 'qual') OR starts_with(m.name, 'sys_') OR starts_with(m.name, 'funcId'))),
one AS (
  SELECT tsuid, name, arg_max(value, parent) AS value, arg_max(dtype, parent) AS dtype FROM copies GROUP BY tsuid, name)
SELECT coalesce(m.tsuid, o.tsuid) AS tsuid, coalesce(m.name, o.name) AS name,
       coalesce(o.value, m.value) AS value, coalesce(m.dtype, o.dtype, 'string') AS dtype
FROM metadata m FULL OUTER JOIN one o ON o.tsuid = m.tsuid AND o.name = m.name
