SELECT teacher_id, year(post_date)::INTEGER AS order_year, name AS teacher_name,
    count(*) AS n_lines,
    coalesce(sum(quantity), 0)::DECIMAL(26, 2) AS seats,
    coalesce(sum(total), 0)::DECIMAL(26, 2) AS gross,
    coalesce(sum(refund_total), 0)::DECIMAL(26, 2) AS refunded,
    (gross - refunded)::DECIMAL(26, 2) AS net
FROM order_lines
JOIN post_teachers ON object_id = named_product
JOIN terms ON term_id = teacher_id
LEFT JOIN refund_sums USING (order_item_id)
WHERE NOT is_refund AND post_type = 'shop_order' AND post_date IS NOT NULL
    AND post_status IN ('wc-processing', 'wc-completed', 'wc-refunded')
GROUP BY teacher_id, order_year, name
