SELECT tsuid, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*)::BIGINT AS nb_written
FROM points GROUP BY tsuid
