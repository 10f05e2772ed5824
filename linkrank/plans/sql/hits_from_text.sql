-- Ten unnormalised HITS rounds on the saved text graph: parsed lines, every neighbour entry an edge.
WITH RECURSIVE s AS (
  SELECT regexp_replace(line, '[ \t\r]+$', '') AS stripped FROM graph_text
), f AS (
  SELECT stripped, string_split(stripped, chr(9)) AS fields FROM s
), p AS (
  SELECT stripped, fields, len(fields) AS n,
         fields[len(fields)] AS list_text,
         CASE WHEN len(fields) = 3 THEN fields[2] END AS rank_text,
         list_filter(string_split(fields[len(fields)], ' '), lambda t: t <> '') AS tokens
  FROM f
), valid AS (
  SELECT stripped, TRY_CAST(fields[1] AS BIGINT) AS id,
         TRY_CAST(rank_text AS DOUBLE) AS rank,
         CASE WHEN list_text = 'HANG' THEN []::BIGINT[] ELSE list_transform(tokens, lambda t: TRY_CAST(t AS BIGINT)) END AS neighbors
  FROM p
  WHERE n IN (2, 3)
    AND regexp_full_match(fields[1], '[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
    AND (n = 2 OR (regexp_full_match(rank_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(rank_text AS DOUBLE))))
    AND (list_text = 'HANG' OR (len(tokens) > 0
         AND len(list_filter(tokens, lambda t: NOT regexp_full_match(t, '[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL)) = 0))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY stripped DESC) AS rn FROM valid
),
parsed AS (SELECT id, neighbors FROM r WHERE rn = 1),
e AS (SELECT id AS src, unnest(neighbors) AS dst FROM parsed),
v AS (SELECT id FROM parsed UNION SELECT dst FROM e),
moves AS (
  SELECT src AS u, dst AS x, 1 AS kind FROM e
  UNION ALL SELECT dst AS u, src AS x, 2 AS kind FROM e
  UNION ALL SELECT id AS u, id AS x, 0 AS kind FROM v
),
hr(k, id, a, h) AS (
  SELECT 0, id, 1::HUGEINT, 1::HUGEINT FROM v
  UNION ALL
  SELECT r.k + 1, m.x,
         sum(CASE WHEN m.kind = 1 THEN r.h ELSE 0 END)::HUGEINT,
         sum(CASE WHEN m.kind = 2 THEN r.a ELSE 0 END)::HUGEINT
  FROM hr r JOIN moves m ON m.u = r.id
  WHERE r.k < 10
  GROUP BY r.k, m.x
)
SELECT id, a::VARCHAR::DOUBLE AS authority, h::VARCHAR::DOUBLE AS hub FROM hr WHERE k = 10
