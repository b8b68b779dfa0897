SELECT refunded_item_id AS order_item_id,
    count(*) AS n_refunds,
    sum(coalesce(quantity, 0))::DECIMAL(26, 2) AS refund_quantity,
    sum(abs(coalesce(total, 0)))::DECIMAL(26, 2) AS refund_total,
    bool_or(changed) AS refund_changed
FROM order_lines
WHERE refunded_item_id IS NOT NULL
GROUP BY refunded_item_id
