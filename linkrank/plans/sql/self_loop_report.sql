-- Vertices with edges to themselves and the number of such rows.
SELECT src AS id, count(*)::BIGINT AS copies FROM link_edges WHERE dst = src GROUP BY src
