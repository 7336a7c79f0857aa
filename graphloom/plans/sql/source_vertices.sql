SELECT DISTINCT src AS id FROM follow_edges
