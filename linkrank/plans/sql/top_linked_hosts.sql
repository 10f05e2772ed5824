-- The 30 hosts receiving the most edges from other hosts.
WITH h AS (
  SELECT id, regexp_extract(url, '://([^/?#:]*)', 1) AS host FROM url_dictionary WHERE contains(url, '://')
), v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), hosts AS (
  SELECT DISTINCT h.host FROM v JOIN h USING (id)
), x AS (
  SELECT d.host, count(*) AS n
  FROM link_edges e JOIN h s ON s.id = e.src JOIN h d ON d.id = e.dst
  WHERE s.host <> d.host GROUP BY d.host
), r AS (
  SELECT hosts.host, coalesce(x.n, 0)::BIGINT AS external_in FROM hosts LEFT JOIN x USING (host)
)
SELECT (row_number() OVER (ORDER BY external_in DESC, host ASC))::INTEGER AS position, host, external_in
FROM r ORDER BY external_in DESC, host ASC LIMIT 30
