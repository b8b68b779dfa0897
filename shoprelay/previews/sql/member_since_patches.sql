SELECT customer_id AS member_id, member_since
FROM wc_customer_lookup JOIN user_first_starts USING (user_id)
