SELECT id AS order_number, member_id, order_date, completed_date, order_status,
    post_excerpt AS customer_note, transaction_id, created_via AS source, payment_method,
    (SELECT amount FROM text_readings WHERE text = order_total) AS order_total_value
FROM posts
JOIN order_statuses USING (id)
JOIN order_members USING (id)
JOIN order_timestamps USING (id)
JOIN order_days USING (id)
JOIN order_attribute_texts USING (id)
