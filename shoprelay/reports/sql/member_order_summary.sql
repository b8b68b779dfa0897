SELECT customer_id AS member_id, plan_label AS plan, count(p.id) AS n_orders,
    coalesce(sum(order_total_value) FILTER (order_status = 'Completed'), 0)::DECIMAL(26, 2)
        AS completed_value,
    min(p.post_date) AS first_order, max(p.post_date) AS last_order
FROM wc_customer_lookup c
JOIN customer_labels USING (customer_id)
LEFT JOIN (
    posts p JOIN order_members m ON m.id = p.id JOIN rebuild_orders ON order_number = p.id
) ON m.user_id = c.user_id
GROUP BY customer_id, plan_label
