SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS n_rows, count(DISTINCT (src, dst))::BIGINT AS n_pairs
FROM follow_edges
WHERE created_at IS NOT NULL
  AND loaded_at <= CAST(CAST(created_at AS DATE) + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY 1
