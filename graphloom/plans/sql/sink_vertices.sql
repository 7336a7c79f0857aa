SELECT DISTINCT dst AS id FROM follow_edges WHERE dst NOT IN (SELECT src FROM follow_edges)
