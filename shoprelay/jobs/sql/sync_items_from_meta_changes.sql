SELECT order_item_id, order_id AS parent_order_number, quantity AS item_quantity,
    product_id AS original_product_id, total AS cost, total AS item_cost, subtotal AS revenue,
    'shop-sync - 2026-01-01' AS source, false AS custom_flag
FROM line_values
WHERE order_item_id IN (
    SELECT id FROM pending_keys
    WHERE table_name IN ('woocommerce_order_items', 'woocommerce_order_itemmeta')
)
