SELECT customer_id, name AS full_name, n.first_name, n.last_name
FROM wc_customer_lookup c JOIN name_readings n ON name = c.first_name || ' ' || c.last_name
