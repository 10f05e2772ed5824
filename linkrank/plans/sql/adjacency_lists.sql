-- Ascending out-neighbour list of every vertex, one entry per parallel edge.
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), l AS (
  SELECT src AS id, list(dst ORDER BY dst) AS neighbors FROM link_edges WHERE dst IS NOT NULL GROUP BY src
)
SELECT v.id, coalesce(l.neighbors, []::BIGINT[]) AS neighbors FROM v LEFT JOIN l USING (id)
