-- One hub update from the checkpoint's latest authority scores (missing = 0).
WITH latest AS (
  SELECT id, authority, row_number() OVER (PARTITION BY id ORDER BY round DESC) AS rn FROM hits_checkpoint
)
SELECT e.src AS id, sum(coalesce(l.authority, 0)::HUGEINT)::VARCHAR::DOUBLE AS hub
FROM link_edges e LEFT JOIN (SELECT id, authority FROM latest WHERE rn = 1) l ON l.id = e.dst
WHERE e.dst IS NOT NULL GROUP BY e.src
