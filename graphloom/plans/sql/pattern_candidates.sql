WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
     s AS (SELECT DISTINCT src AS id FROM follow_edges),
     n AS (SELECT DISTINCT pattern_name, pattern_id, label FROM pattern_nodes)
SELECT n.pattern_name, n.pattern_id, v.id
FROM n JOIN v ON v.id % 100 = n.label
WHERE v.id IN (SELECT id FROM s)
   OR NOT EXISTS (SELECT 1 FROM pattern_edges pe WHERE pe.pattern_name = n.pattern_name AND pe.pattern_src = n.pattern_id)
