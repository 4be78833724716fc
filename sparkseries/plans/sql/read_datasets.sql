SELECT m.dataset, d.description, m.pos, m.tsuid, s.fid
FROM members m
JOIN datasets d ON d.name = m.dataset
LEFT JOIN series s ON s.tsuid = m.tsuid
