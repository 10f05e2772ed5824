-- Dictionary text lines: id TAB url.
SELECT id::VARCHAR || chr(9) || url AS line FROM url_dictionary
