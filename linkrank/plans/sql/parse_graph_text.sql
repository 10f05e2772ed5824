-- Typed rows of the saved text graph: valid lines only, the greatest stripped line per id.
WITH s AS (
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
)
SELECT id, rank, neighbors FROM r WHERE rn = 1
