SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(DISTINCT (src, dst))::BIGINT AS n_pairs, count(DISTINCT src)::BIGINT AS n_followers
FROM follow_edges WHERE created_at IS NOT NULL GROUP BY 1
