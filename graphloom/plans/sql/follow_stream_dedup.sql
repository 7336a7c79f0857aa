SELECT DISTINCT src, dst, created_at, loaded_at FROM follow_edges
