SELECT * FROM sync_orders
