-- Vertices receiving at least 0.1% of all edges, with their in-degree.
WITH e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
c AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst)
SELECT id, n::DOUBLE AS in_degree_est FROM c WHERE n >= 0.001 * (SELECT count(*) FROM e)
