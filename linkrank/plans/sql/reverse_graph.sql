-- Ascending in-neighbour list of every vertex, one entry per parallel edge.
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), l AS (
  SELECT dst AS id, list(src ORDER BY src) AS in_neighbors FROM link_edges WHERE dst IS NOT NULL GROUP BY dst
)
SELECT v.id, coalesce(l.in_neighbors, []::BIGINT[]) AS in_neighbors FROM v LEFT JOIN l USING (id)
