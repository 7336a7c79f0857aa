WITH follows AS (SELECT DISTINCT src AS a, dst AS c FROM follow_edges WHERE src <> dst),
sizes AS (SELECT a, count(*) AS n FROM follows GROUP BY a),
common AS (
    SELECT x.a, y.a AS b, count(*) AS n_common
    FROM follows x JOIN follows y ON x.c = y.c AND x.a < y.a
    GROUP BY x.a, y.a HAVING count(*) >= 5)
SELECT common.a, common.b, n_common, n_common / (p.n + q.n - n_common) AS similarity
FROM common JOIN sizes p ON p.a = common.a JOIN sizes q ON q.a = common.b
WHERE 2 * n_common >= p.n + q.n - n_common
