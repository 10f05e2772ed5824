-- Issues of the rank checkpoint against the graph.
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), latest AS (
  SELECT id, rank, iteration, row_number() OVER (PARTITION BY id ORDER BY iteration DESC) AS rn FROM rank_checkpoint
), l AS (SELECT id, rank, iteration FROM latest WHERE rn = 1),
t AS (SELECT max(iteration) AS top FROM rank_checkpoint)
SELECT id, 'not_in_graph' AS issue FROM l WHERE id NOT IN (SELECT id FROM v)
UNION ALL SELECT id, 'missing' FROM v WHERE id NOT IN (SELECT id FROM l)
UNION ALL SELECT l.id, 'null_rank' FROM l JOIN v USING (id) WHERE l.rank IS NULL
UNION ALL SELECT l.id, 'stale' FROM l JOIN v USING (id), t WHERE l.iteration < t.top
