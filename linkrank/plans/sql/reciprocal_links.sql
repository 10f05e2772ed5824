-- Unordered pairs of distinct vertices with an edge each way.
SELECT DISTINCT e1.src AS a, e1.dst AS b
FROM link_edges e1 JOIN link_edges e2 ON e1.src = e2.dst AND e1.dst = e2.src
WHERE e1.src < e1.dst
