SELECT * FROM wc_customer_lookup
