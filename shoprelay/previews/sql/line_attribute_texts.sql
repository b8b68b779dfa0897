-- A value is wrapped in a list so that a stored null differs from an absent key.
SELECT order_item_id, order_id,
    coalesce(max([latest_value]) FILTER (meta_key = '_qty'), ['0'])[1] AS qty,
    coalesce(max([latest_value]) FILTER (meta_key = '_line_subtotal'), ['0'])[1] AS line_subtotal,
    coalesce(max([latest_value]) FILTER (meta_key = '_line_total'), ['0'])[1] AS line_total,
    coalesce(max([latest_value]) FILTER (meta_key = '_product_id'), ['0'])[1] AS product_id,
    coalesce(max([latest_value]) FILTER (meta_key = '_variation_id'), ['0'])[1] AS variation_id,
    max(latest_value) FILTER (meta_key = '_refunded_item_id') AS refunded_item_id
FROM woocommerce_order_items
LEFT JOIN meta_values ON meta_table = 'woocommerce_order_itemmeta' AND owner_id = order_item_id
WHERE order_item_type = 'line_item'
GROUP BY order_item_id, order_id
