-- Each checkpoint id's latest rank with its dictionary URL.
WITH latest AS (
  SELECT id, rank, row_number() OVER (PARTITION BY id ORDER BY iteration DESC) AS rn FROM rank_checkpoint
)
SELECT l.id, d.url, l.rank FROM latest l JOIN url_dictionary d USING (id) WHERE l.rn = 1
