WITH patch AS (
    SELECT owner_id AS order_item_id, amount
    FROM meta_values LEFT JOIN text_readings ON text = latest_value
    WHERE meta_table = 'woocommerce_order_itemmeta' AND meta_key = '_qty'
)
SELECT order_item_id, coalesce(amount, item_quantity) AS quantity, order_item_status AS status,
    refund_amount
FROM patch FULL JOIN stored_item_state USING (order_item_id)
