WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
     p AS (SELECT dst AS id, list_sort(list(DISTINCT src)) AS preds FROM follow_edges GROUP BY dst)
SELECT v.id, coalesce(p.preds, []::BIGINT[]) AS predecessors FROM v LEFT JOIN p ON v.id = p.id
