SELECT src, dst FROM follow_edges
