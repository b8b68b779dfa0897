SELECT customer_id, membership_id, start_text
FROM wc_customer_lookup JOIN membership_posts USING (user_id)
