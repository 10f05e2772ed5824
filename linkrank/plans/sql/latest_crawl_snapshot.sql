-- Each document's latest fetch and its number of distinct fetch times.
WITH r AS (
  SELECT doc_id, fetched_at, payload,
         row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC) AS rn,
         count(DISTINCT fetched_at) OVER (PARTITION BY doc_id) AS fetches
  FROM crawl_dump
)
SELECT doc_id, fetched_at, payload, fetches::BIGINT AS fetches FROM r WHERE rn = 1
