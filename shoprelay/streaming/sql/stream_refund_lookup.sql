SELECT l.order_item_id AS refund_line_id, l.refunded_item_id AS order_item_id,
    l.quantity::DECIMAL(16, 2) AS line_quantity, l.total::DECIMAL(16, 2) AS line_total,
    c.external_id IS NOT NULL AS in_target, c.quantity AS stored_quantity,
    c.refund_amount AS stored_refund
FROM order_lines l
LEFT JOIN crm_records c ON c.object_name = 'order_item' AND c.external_id = l.refunded_item_id
WHERE l.refunded_item_id IN (
    SELECT id FROM pending_items UNION SELECT refunded_item_id FROM order_lines WHERE changed
)
