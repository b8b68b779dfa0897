WITH last_refunds AS (
    SELECT * FROM order_lines WHERE changed AND refunded_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY refunded_item_id ORDER BY order_item_id DESC) = 1
)
SELECT r.refunded_item_id AS order_item_id, r.order_item_id AS refund_line_id,
    r.quantity AS refund_quantity, r.total AS refund_total,
    CASE WHEN t.order_item_id IS NOT NULL THEN 'target'
        WHEN b.order_item_id IS NOT NULL THEN 'batch'
        ELSE 'none' END AS found_in,
    if(found_in = 'target', t.item_quantity, b.quantity) AS earlier_quantity,
    t.refund_amount AS earlier_amount
FROM last_refunds r
LEFT JOIN stored_item_state t ON t.order_item_id = r.refunded_item_id
LEFT JOIN order_lines b ON b.order_item_id = r.refunded_item_id AND b.changed
