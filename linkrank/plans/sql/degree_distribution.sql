-- Number of vertices per in-degree and per out-degree value.
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), d AS (
  SELECT v.id,
         (SELECT count(*) FROM link_edges e WHERE e.dst = v.id) AS in_degree,
         (SELECT count(*) FROM link_edges e WHERE e.src = v.id AND e.dst IS NOT NULL) AS out_degree
  FROM v
)
SELECT 'in' AS kind, in_degree::BIGINT AS degree, count(*)::BIGINT AS vertices FROM d GROUP BY in_degree
UNION ALL
SELECT 'out' AS kind, out_degree::BIGINT AS degree, count(*)::BIGINT AS vertices FROM d GROUP BY out_degree
