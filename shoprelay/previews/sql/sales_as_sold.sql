SELECT order_item_id, order_id AS parent_order_number, status AS order_item_status,
    quantity::DECIMAL(26, 2) AS item_quantity, sold_product AS original_product_id,
    total AS cost, total AS item_cost, subtotal AS revenue,
    'shop-sync - 2026-01-01' AS source, false AS custom_flag
FROM order_lines WHERE NOT is_refund
