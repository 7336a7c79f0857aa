WITH c AS (SELECT dst AS id, count(DISTINCT src) FILTER (WHERE src <> dst)::BIGINT AS n_followers
           FROM follow_edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY n_followers DESC, id) AS INTEGER) AS position, id, n_followers
FROM c ORDER BY n_followers DESC, id LIMIT 100
