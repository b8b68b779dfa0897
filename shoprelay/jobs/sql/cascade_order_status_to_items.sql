SELECT order_item_id, order_id AS parent_order_number, order_item_status AS old_status,
    status AS new_status
FROM order_lines JOIN stored_item_state USING (order_item_id)
WHERE post_type = 'shop_order'
    AND order_id IN (SELECT id FROM pending_posts)
    AND refund_amount IS NULL
    AND order_item_status IS DISTINCT FROM status
