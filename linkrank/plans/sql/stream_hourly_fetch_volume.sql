-- Distinct fetches and documents per UTC hour of fetch time.
SELECT date_trunc('hour', fetched_at) AS window_start,
       count(DISTINCT (doc_id, fetched_at))::BIGINT AS fetches,
       count(DISTINCT doc_id)::BIGINT AS documents
FROM crawl_dump GROUP BY 1
