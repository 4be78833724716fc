WITH ids AS (SELECT DISTINCT tsuid FROM points),
joined AS (SELECT ids.tsuid, s.metric, s.tags FROM ids LEFT JOIN series s ON s.tsuid = ids.tsuid),
tagged AS (
  SELECT tsuid, metric, unnest(map_entries(tags)) AS e FROM joined WHERE cardinality(tags) > 0)
SELECT tsuid, metric, e['key'] AS tag_key, e['value'] AS tag_value FROM tagged
UNION ALL
SELECT tsuid, metric, NULL, NULL FROM joined WHERE tags IS NULL OR cardinality(tags) = 0
