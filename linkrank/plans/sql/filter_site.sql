-- Dictionary rows whose host contains 'dailyorbit.test'.
SELECT id, url FROM url_dictionary
WHERE contains(url, '://') AND contains(regexp_extract(url, '://([^/?#:]*)', 1), 'dailyorbit.test')
