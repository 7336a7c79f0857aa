SELECT id, id % 100 AS label FROM (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges)
