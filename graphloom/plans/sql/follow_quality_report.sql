SELECT 'self_loop' AS check_name, count(*) FILTER (WHERE src = dst)::BIGINT AS n_rows FROM follow_edges
UNION ALL SELECT 'negative_id', count(*) FILTER (WHERE src < 0 OR dst < 0) FROM follow_edges
UNION ALL SELECT 'null_created', count(*) FILTER (WHERE created_at IS NULL) FROM follow_edges
UNION ALL SELECT 'late', count(*) FILTER (WHERE loaded_at > created_at + INTERVAL 24 HOUR) FROM follow_edges
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM follow_edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, created_at, loaded_at FROM follow_edges))
UNION ALL SELECT 'repeat_pair', (SELECT count(*) FROM follow_edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follow_edges))
