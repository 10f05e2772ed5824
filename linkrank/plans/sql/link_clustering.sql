WITH vertices AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL),
near AS (
  SELECT src AS id, dst AS other FROM link_edges WHERE dst <> src
  UNION
  SELECT dst, src FROM link_edges WHERE dst <> src
),
counts AS (SELECT id, count(*) AS neighbors FROM near GROUP BY id),
closed AS (
  SELECT a.id, count(*) AS triangles
  FROM near a JOIN near b ON a.id = b.id AND a.other < b.other JOIN near c ON c.id = a.other AND c.other = b.other
  GROUP BY a.id
)
SELECT id, coalesce(neighbors, 0) AS neighbors, coalesce(triangles, 0) AS triangles,
  CASE WHEN neighbors >= 2 THEN coalesce(triangles, 0) / (neighbors * (neighbors - 1) / 2) END AS clustering
FROM vertices LEFT JOIN counts USING (id) LEFT JOIN closed USING (id)
