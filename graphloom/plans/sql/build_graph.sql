WITH ends AS (SELECT src AS id FROM road_arcs UNION SELECT dst FROM road_arcs)
SELECT id, bool_or(listed) AS listed FROM (
  SELECT id, true AS listed FROM road_nodes UNION ALL SELECT id, false FROM ends) GROUP BY id
