WITH layers AS (
    SELECT 1 AS layer, order_item_id, order_item_status, item_quantity, refund_amount
    FROM stored_item_state
    UNION ALL
    SELECT 2, order_item_id, sale.order_item_status, sale.item_quantity, refund_amount
    FROM sync_order_items sale LEFT JOIN stored_item_state USING (order_item_id)
    UNION ALL
    SELECT 3, order_item_id, order_item_status, item_quantity, refund_amount FROM refund_patches
)
SELECT order_item_id, order_item_status AS status, item_quantity AS quantity, refund_amount
FROM layers
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY layer DESC) = 1
