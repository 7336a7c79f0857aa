SELECT id, list_sort(list(DISTINCT label)) AS labels FROM vertex_labels
WHERE label IS NOT NULL GROUP BY id HAVING count(DISTINCT label) > 1
