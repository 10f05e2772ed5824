-- Ten link rank iterations where vertices with no edge in or out leave after the first.
WITH e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
deg AS (SELECT v.id, (SELECT count(*) FROM e WHERE e.src = v.id) AS od FROM v),
r0 AS (SELECT deg.id, deg.od, 1.0 / n.n AS rank FROM deg, n),
r1 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r0 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r0 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r0 q ON q.id = e.src GROUP BY e.dst) c USING (id)
  WHERE p.od > 0 OR p.id IN (SELECT dst FROM e)
),
r2 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r1 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r1 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r1 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r3 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r2 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r2 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r2 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r4 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r3 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r3 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r3 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r5 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r4 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r4 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r4 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r6 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r5 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r5 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r5 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r7 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r6 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r6 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r6 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r8 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r7 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r7 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r7 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r9 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r8 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r8 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r8 q ON q.id = e.src GROUP BY e.dst) c USING (id)
),
r10 AS (
  SELECT p.id, p.od,
    0.15 / n.n + 0.85 * (SELECT coalesce(sum(rank), 0) FROM r9 WHERE od = 0) / n.n + 0.85 * coalesce(c.s, 0) AS rank
  FROM r9 p CROSS JOIN n
  LEFT JOIN (SELECT e.dst AS id, sum(q.rank / q.od) AS s FROM e JOIN r9 q ON q.id = e.src GROUP BY e.dst) c USING (id)
)
SELECT id, rank FROM r10
