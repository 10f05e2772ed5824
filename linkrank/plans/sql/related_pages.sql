WITH linkers AS (SELECT DISTINCT dst AS id, src FROM link_edges WHERE dst <> src),
sizes AS (SELECT id, count(*) AS n FROM linkers GROUP BY id),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared
  FROM linkers a JOIN linkers b ON a.src = b.src AND a.id < b.id
  GROUP BY a.id, b.id HAVING count(*) >= 2
)
SELECT id_a, id_b, u.url AS url_a, v.url AS url_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM pairs JOIN sizes a ON a.id = id_a JOIN sizes b ON b.id = id_b
  LEFT JOIN url_dictionary u ON u.id = id_a LEFT JOIN url_dictionary v ON v.id = id_b
WHERE 5 * shared >= a.n + b.n - shared
