SELECT src, dst, count(*)::BIGINT AS n_rows, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, max(loaded_at) AS last_loaded_at
FROM follow_edges GROUP BY src, dst
