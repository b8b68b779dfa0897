SELECT * FROM rebuild_orders WHERE order_number IN (SELECT id FROM pending_posts)
