-- Every vertex of the saved graph: each src and each non-null dst.
SELECT src AS id FROM link_edges
UNION
SELECT dst AS id FROM link_edges WHERE dst IS NOT NULL
