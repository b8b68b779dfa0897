-- Every line_item row with its attributes read, whether or not its post exists. A value is
-- wrapped in a list so that an unreadable one differs from an absent key.
SELECT order_item_id, order_id,
    coalesce(max([amount]) FILTER (meta_key = '_qty'), [0])[1] AS quantity,
    coalesce(max([amount]) FILTER (meta_key = '_line_subtotal'), [0])[1] AS subtotal,
    coalesce(max([amount]) FILTER (meta_key = '_line_total'), [0])[1] AS total,
    coalesce(max([id]) FILTER (meta_key = '_product_id'), [0])[1] AS product_id,
    max(id) FILTER (meta_key = '_product_id') AS named_product,
    coalesce(max([id]) FILTER (meta_key = '_variation_id'), [0])[1] AS variation_id,
    if(bool_or(meta_key = '_variation_id' AND latest_value = '0'), product_id, variation_id)
        AS sold_product,
    max(id) FILTER (meta_key = '_refunded_item_id') AS refunded_item_id,
    count(latest_value) FILTER (meta_key = '_refunded_item_id') > 0 AS is_refund
FROM woocommerce_order_items
LEFT JOIN meta_values ON meta_table = 'woocommerce_order_itemmeta' AND owner_id = order_item_id
LEFT JOIN text_readings ON text = latest_value
WHERE order_item_type = 'line_item'
GROUP BY order_item_id, order_id
