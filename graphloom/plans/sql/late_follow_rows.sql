SELECT src, dst, created_at, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0) AS BIGINT) AS lateness_hours
FROM follow_edges
WHERE created_at IS NULL OR loaded_at > created_at + INTERVAL 24 HOUR
