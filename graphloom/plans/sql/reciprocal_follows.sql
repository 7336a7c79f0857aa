SELECT DISTINCT e.src AS a, e.dst AS b
FROM follow_edges e JOIN follow_edges r ON e.src = r.dst AND e.dst = r.src
WHERE e.src < e.dst
