SELECT order_item_id, refund_line_id, found_in, 'Refunded' AS order_item_status,
    (refund_quantity + if(found_in = 'none', 0, earlier_quantity))::DECIMAL(26, 2) AS item_quantity,
    CASE WHEN found_in = 'none' THEN refund_total
        WHEN earlier_amount IS NULL THEN abs(refund_total)
        ELSE refund_total + earlier_amount END::DECIMAL(26, 2) AS refund_amount
FROM refund_prior_states
