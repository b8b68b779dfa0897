SELECT * FROM pending_keys WHERE table_name = 'term_taxonomy'
