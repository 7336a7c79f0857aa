WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
     l AS (SELECT id, CASE WHEN count(DISTINCT label) = 1 THEN min(label) END AS label FROM vertex_labels GROUP BY id)
SELECT l.label, count(*)::BIGINT AS n_vertices FROM v LEFT JOIN l ON v.id = l.id GROUP BY l.label
