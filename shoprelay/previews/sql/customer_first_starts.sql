SELECT customer_id, member_since FROM wc_customer_lookup LEFT JOIN user_first_starts USING (user_id)
