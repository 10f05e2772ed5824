-- Adjacency text lines: id TAB ascending neighbours, or id TAB HANG.
WITH v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), l AS (
  SELECT src AS id, string_agg(dst::VARCHAR, ' ' ORDER BY dst) AS n FROM link_edges WHERE dst IS NOT NULL GROUP BY src
)
SELECT v.id::VARCHAR || chr(9) || coalesce(l.n, 'HANG') AS line FROM v LEFT JOIN l USING (id)
