SELECT table_name, id, first_trigger_id, operation, last_created_at, n_changes
FROM pending_keys
WHERE table_name IN (
    'wc_customer_lookup', 'posts', 'woocommerce_order_items', 'term_taxonomy',
    'woocommerce_order_itemmeta'
)
