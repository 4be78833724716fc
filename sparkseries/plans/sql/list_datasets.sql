SELECT d.name, d.description, coalesce(c.n, 0)::BIGINT AS size
FROM datasets d
LEFT JOIN (SELECT dataset, count(*) AS n FROM members GROUP BY dataset) c ON c.dataset = d.name
