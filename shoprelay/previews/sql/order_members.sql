SELECT o.id, r.id AS user_id,
    (SELECT min(customer_id) FROM wc_customer_lookup c WHERE c.user_id = r.id) AS member_id
FROM order_attribute_texts o LEFT JOIN text_readings r ON r.text = o.user_id
