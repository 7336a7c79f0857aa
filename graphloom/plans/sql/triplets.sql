WITH l AS (SELECT id, CASE WHEN count(DISTINCT label) = 1 THEN min(label) END AS label FROM vertex_labels GROUP BY id)
SELECT e.src, e.dst, s.label AS src_label, d.label AS dst_label
FROM follow_edges e LEFT JOIN l s ON e.src = s.id LEFT JOIN l d ON e.dst = d.id
