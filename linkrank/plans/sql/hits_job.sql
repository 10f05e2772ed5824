-- Ten simultaneous, unnormalised HITS rounds from 1, summed exactly.
WITH RECURSIVE
e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM e),
moves AS (
  SELECT src AS u, dst AS x, 1 AS kind FROM e
  UNION ALL SELECT dst AS u, src AS x, 2 AS kind FROM e
  UNION ALL SELECT id AS u, id AS x, 0 AS kind FROM v
),
r(k, id, a, h) AS (
  SELECT 0, id, 1::HUGEINT, 1::HUGEINT FROM v
  UNION ALL
  SELECT r.k + 1, m.x,
         sum(CASE WHEN m.kind = 1 THEN r.h ELSE 0 END)::HUGEINT,
         sum(CASE WHEN m.kind = 2 THEN r.a ELSE 0 END)::HUGEINT
  FROM r JOIN moves m ON m.u = r.id
  WHERE r.k < 10
  GROUP BY r.k, m.x
)
SELECT id, a::VARCHAR::DOUBLE AS authority, h::VARCHAR::DOUBLE AS hub FROM r WHERE k = 10
