SELECT r.order_item_id, n_refunds, 'Refunded' AS order_item_status,
    (coalesce(sale.quantity, 0) + refund_quantity)::DECIMAL(26, 2) AS item_quantity,
    refund_total AS refund_amount
FROM refund_sums r
LEFT JOIN order_lines sale ON sale.order_item_id = r.order_item_id AND NOT sale.is_refund
WHERE refund_changed OR r.order_item_id IN (SELECT id FROM pending_items)
