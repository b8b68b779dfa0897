SELECT s.* REPLACE (
        if(n_refunds > 0, 'Refunded', s.order_item_status) AS order_item_status,
        (s.item_quantity + coalesce(refund_quantity, 0))::DECIMAL(26, 2) AS item_quantity
    ),
    refund_total AS refund_amount
FROM sales_as_sold s LEFT JOIN refund_sums USING (order_item_id)
