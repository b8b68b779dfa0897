SELECT order_item_id,
    coalesce(item_quantity, 0) AS stored_quantity,
    (coalesce(quantity, 0) + coalesce(refund_quantity, 0))::DECIMAL(26, 2) AS expected_quantity,
    coalesce(refund_amount, 0) AS stored_refund,
    coalesce(refund_total, 0) AS expected_refund,
    changed OR coalesce(refund_changed, false) AS has_pending
FROM order_lines
JOIN stored_item_state USING (order_item_id)
LEFT JOIN refund_sums USING (order_item_id)
WHERE NOT is_refund AND (stored_quantity != expected_quantity OR stored_refund != expected_refund)
