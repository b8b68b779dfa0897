SELECT order_item_id, order_id, post_type, post_status FROM order_lines
