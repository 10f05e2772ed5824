-- One-row profile of the saved graph.
WITH e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM e),
o AS (SELECT src AS id, count(*) AS c FROM e GROUP BY src),
i AS (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst),
d AS (SELECT v.id, coalesce(o.c, 0) AS od, coalesce(i.c, 0) AS idg FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id))
SELECT
  (SELECT count(*) FROM v)::BIGINT AS vertices,
  (SELECT count(*) FROM e)::BIGINT AS edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e))::BIGINT AS distinct_edges,
  (SELECT count(*) FROM d WHERE od = 0)::BIGINT AS dangling,
  (SELECT count(*) FROM d WHERE od = 0 AND idg = 0)::BIGINT AS isolated,
  (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS self_loops,
  (SELECT coalesce(max(idg), 0) FROM d)::BIGINT AS max_in_degree,
  (SELECT coalesce(max(od), 0) FROM d)::BIGINT AS max_out_degree
