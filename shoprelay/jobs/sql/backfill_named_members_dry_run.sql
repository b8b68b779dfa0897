SELECT customer_id, user_id, first_name, last_name, member_since
FROM wc_customer_lookup
JOIN user_first_starts USING (user_id)
SEMI JOIN name_matches USING (customer_id)
