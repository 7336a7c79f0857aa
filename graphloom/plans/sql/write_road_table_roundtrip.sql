SELECT src, dst, weight FROM road_arcs WHERE weight IS NOT NULL
