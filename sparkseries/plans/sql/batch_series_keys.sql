WITH rows AS (
  SELECT metric, tags FROM point_batch WHERE metric IS NOT NULL AND tags IS NOT NULL AND cardinality(tags) > 0),
keyed AS (
  SELECT metric,
         metric || '{' || array_to_string(list_transform(list_sort(map_entries(tags)),
           lambda e: replace(replace(replace(url_encode(e.key), '%20', '+'), '~', '%7E'), '%2A', '*') || '=' ||
                replace(replace(replace(url_encode(coalesce(e.value, '')), '%20', '+'), '~', '%7E'), '%2A', '*')), ',')
         || '}' AS key_fid
  FROM rows)
SELECT key_fid, md5(key_fid) AS tsuid, any_value(metric) AS metric, count(*)::BIGINT AS nb_rows
FROM keyed GROUP BY key_fid
