-- In-degree of every vertex, 0 when nothing links to it.
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), i AS (
  SELECT dst AS id, count(*) AS c FROM link_edges WHERE dst IS NOT NULL GROUP BY dst
)
SELECT v.id, coalesce(i.c, 0)::BIGINT AS in_degree FROM v LEFT JOIN i USING (id)
