WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
     o AS (SELECT src AS id, count(*) AS n FROM follow_edges GROUP BY src)
SELECT coalesce(o.n, 0)::BIGINT AS out_degree, count(*)::BIGINT AS n_vertices
FROM v LEFT JOIN o ON v.id = o.id GROUP BY 1
