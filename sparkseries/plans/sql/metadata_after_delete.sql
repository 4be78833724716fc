SELECT m.tsuid, m.name, m.value, m.dtype FROM metadata m
WHERE NOT EXISTS (
  SELECT 1 FROM md_changes c WHERE c.deleted AND c.tsuid = m.tsuid AND c.name = m.name)
