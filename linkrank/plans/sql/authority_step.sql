-- One authority update from the checkpoint's latest hub scores (missing = 0).
WITH latest AS (
  SELECT id, hub, row_number() OVER (PARTITION BY id ORDER BY round DESC) AS rn FROM hits_checkpoint
)
SELECT e.dst AS id, sum(coalesce(l.hub, 0)::HUGEINT)::VARCHAR::DOUBLE AS authority
FROM link_edges e LEFT JOIN (SELECT id, hub FROM latest WHERE rn = 1) l ON l.id = e.src
WHERE e.dst IS NOT NULL GROUP BY e.dst
