-- The dictionary's distinct URLs numbered from 0 in binary order.
SELECT (row_number() OVER (ORDER BY url COLLATE "binary") - 1)::BIGINT AS id, url
FROM (SELECT DISTINCT url FROM url_dictionary)
