WITH sales AS (SELECT * FROM order_lines WHERE NOT is_refund)
SELECT order_item_id, if(n_refunds > 0, 'Refunded', status) AS order_item_status,
    (if(is_refund IS NULL, 0, quantity) + coalesce(refund_quantity, 0))::DECIMAL(26, 2)
        AS item_quantity,
    refund_total AS refund_amount
FROM sales FULL JOIN refund_sums USING (order_item_id)
WHERE changed OR refund_changed
