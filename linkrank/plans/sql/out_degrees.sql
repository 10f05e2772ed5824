-- Out-degree of every vertex (parallel edges and self-loops counted).
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), o AS (
  SELECT src AS id, count(*) AS c FROM link_edges WHERE dst IS NOT NULL GROUP BY src
)
SELECT v.id, coalesce(o.c, 0)::BIGINT AS out_degree, coalesce(o.c, 0) = 0 AS dangling
FROM v LEFT JOIN o USING (id)
