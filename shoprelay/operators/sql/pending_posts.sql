SELECT * FROM pending_keys WHERE table_name = 'posts'
