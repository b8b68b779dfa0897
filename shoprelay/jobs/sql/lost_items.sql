SELECT order_id, order_item_id
FROM woocommerce_order_items
JOIN posts ON id = order_id AND post_type = 'shop_order'
WHERE order_item_type = 'line_item'
    AND order_item_id NOT IN (SELECT order_item_id FROM stored_item_state)
    AND order_item_id NOT IN (SELECT id FROM pending_items)
