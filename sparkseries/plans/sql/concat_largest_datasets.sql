WITH sizes AS (SELECT dataset, count(*) AS n FROM members GROUP BY dataset),
ranked AS (SELECT dataset, n, row_number() OVER (ORDER BY n DESC, dataset) AS r FROM sizes),
l AS (SELECT dataset, n FROM ranked WHERE r = 1),
r AS (SELECT coalesce((SELECT dataset FROM ranked WHERE r = 2), (SELECT dataset FROM l)) AS dataset),
descr AS (SELECT 'Concatenation of ' || (SELECT dataset FROM l) || ' and ' || (SELECT dataset FROM r) AS description)
SELECT m.pos, m.tsuid, (SELECT description FROM descr) AS description
FROM members m WHERE m.dataset = (SELECT dataset FROM l)
UNION ALL
SELECT m.pos + (SELECT n FROM l), m.tsuid, (SELECT description FROM descr)
FROM members m WHERE m.dataset = (SELECT dataset FROM r)
