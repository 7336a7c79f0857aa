SELECT (SELECT count(*) FROM (SELECT src FROM follow_edges UNION SELECT dst FROM follow_edges)) AS n_vertices,
       (SELECT count(*) FROM follow_edges) AS n_edges,
       (SELECT count(DISTINCT src) FROM follow_edges) AS n_sources
