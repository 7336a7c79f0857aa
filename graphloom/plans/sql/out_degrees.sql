WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
     o AS (SELECT src AS id, count(*) AS n FROM follow_edges GROUP BY src),
     i AS (SELECT dst AS id, count(*) AS n FROM follow_edges GROUP BY dst)
SELECT v.id, coalesce(o.n, 0)::BIGINT AS out_degree, coalesce(i.n, 0)::BIGINT AS in_degree
FROM v LEFT JOIN o ON v.id = o.id LEFT JOIN i ON v.id = i.id
