SELECT tsuid, year(epoch_ms(ts_ms))::INTEGER AS year, count(DISTINCT ts_ms)::BIGINT AS nb_points
FROM points
GROUP BY ALL
