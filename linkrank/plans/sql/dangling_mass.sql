-- Checkpoint rank held by vertices without out-edges (1/N where missing or null).
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), dangling AS (
  SELECT id FROM v WHERE id NOT IN (SELECT src FROM link_edges WHERE dst IS NOT NULL)
), latest AS (
  SELECT id, rank, row_number() OVER (PARTITION BY id ORDER BY iteration DESC) AS rn FROM rank_checkpoint
)
SELECT coalesce(sum(coalesce(l.rank, 1.0 / (SELECT count(*) FROM v))), 0.0)::DOUBLE AS mass,
       count(*)::BIGINT AS dangling_vertices
FROM dangling d LEFT JOIN (SELECT id, rank FROM latest WHERE rn = 1) l USING (id)
