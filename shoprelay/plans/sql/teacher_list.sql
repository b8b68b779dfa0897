SELECT term_id, name
FROM terms WHERE term_id IN (SELECT term_id FROM term_taxonomy WHERE parent = 248)
