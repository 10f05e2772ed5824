-- Edges between hosts; a host is the dictionary URL's text after '://' up to '/', '?', '#' or ':'.
WITH h AS (
  SELECT id, regexp_extract(url, '://([^/?#:]*)', 1) AS host FROM url_dictionary WHERE contains(url, '://')
)
SELECT s.host AS src_host, d.host AS dst_host, count(*)::BIGINT AS edges
FROM link_edges e JOIN h s ON s.id = e.src JOIN h d ON d.id = e.dst
GROUP BY s.host, d.host
