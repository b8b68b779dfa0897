SELECT order_item_id, is_refund, refunded_item_id FROM order_lines
