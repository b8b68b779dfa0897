SELECT * FROM pending_keys WHERE table_name = 'woocommerce_order_items'
