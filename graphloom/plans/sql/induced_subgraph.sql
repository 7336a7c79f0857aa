WITH k AS (SELECT DISTINCT id FROM vertex_labels WHERE label <= 8)
SELECT src, dst FROM follow_edges WHERE src IN (SELECT id FROM k) AND dst IN (SELECT id FROM k)
