SELECT src AS id, list_sort(list(DISTINCT dst)) AS successors FROM follow_edges GROUP BY src
