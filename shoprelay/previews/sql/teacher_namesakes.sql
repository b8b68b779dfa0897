SELECT customer_id, first_name, last_name
FROM wc_customer_lookup SEMI JOIN name_matches USING (customer_id)
