-- Per host: vertices on it, internal edges, edges out to and in from other hosts.
WITH h AS (
  SELECT id, regexp_extract(url, '://([^/?#:]*)', 1) AS host FROM url_dictionary WHERE contains(url, '://')
), v AS (
  SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges WHERE dst IS NOT NULL
), m AS (
  SELECT s.host AS src_host, d.host AS dst_host, count(*) AS n
  FROM link_edges e JOIN h s ON s.id = e.src JOIN h d ON d.id = e.dst GROUP BY 1, 2
), p AS (
  SELECT h.host, count(*) AS pages FROM v JOIN h USING (id) GROUP BY h.host
)
SELECT p.host, p.pages::BIGINT AS pages,
  coalesce((SELECT sum(n) FROM m WHERE m.src_host = p.host AND m.dst_host = p.host), 0)::BIGINT AS internal,
  coalesce((SELECT sum(n) FROM m WHERE m.src_host = p.host AND m.dst_host <> p.host), 0)::BIGINT AS external_out,
  coalesce((SELECT sum(n) FROM m WHERE m.dst_host = p.host AND m.src_host <> p.host), 0)::BIGINT AS external_in
FROM p
