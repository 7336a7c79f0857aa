WITH n AS (SELECT DISTINCT pattern_name, pattern_id FROM pattern_nodes),
     p AS (SELECT pattern_name, pattern_dst AS pattern_id, list_sort(list(DISTINCT pattern_src)) AS preds
           FROM pattern_edges GROUP BY 1, 2)
SELECT n.pattern_name, n.pattern_id, coalesce(p.preds, []::BIGINT[]) AS predecessors
FROM n LEFT JOIN p USING (pattern_name, pattern_id)
