-- Each document's latest fetch.
WITH r AS (
  SELECT doc_id, fetched_at, payload, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC) AS rn
  FROM crawl_dump
)
SELECT doc_id, fetched_at, payload FROM r WHERE rn = 1
