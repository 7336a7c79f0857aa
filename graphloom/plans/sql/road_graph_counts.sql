SELECT (SELECT count(*) FROM (SELECT id FROM road_nodes UNION SELECT src FROM road_arcs UNION SELECT dst FROM road_arcs))::BIGINT AS n_vertices,
       (SELECT count(*) FROM road_arcs WHERE weight >= 0)::BIGINT AS n_edges,
       (SELECT count(DISTINCT src) FROM road_arcs WHERE weight >= 0)::BIGINT AS n_sources
