SELECT src, dst, weight,
       CASE WHEN weight IS NULL THEN 'null_weight'
            WHEN weight < 0 THEN 'negative_weight'
            ELSE 'unknown_junction' END AS reason
FROM road_arcs
WHERE weight IS NULL OR weight < 0
   OR src NOT IN (SELECT id FROM road_nodes) OR dst NOT IN (SELECT id FROM road_nodes)
