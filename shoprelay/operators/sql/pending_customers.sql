SELECT * FROM pending_keys WHERE table_name = 'wc_customer_lookup'
