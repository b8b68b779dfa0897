-- What deliver_item_parents returns, without the open chunk ids.
SELECT order_item_id, order_id AS parent_order_number, 'order_item' AS object_name,
    'order_item_id' AS key_field, 'upsert' AS operation, 'CSV' AS content_type, 'LF' AS line_ending
FROM woocommerce_order_items WHERE order_item_type = 'line_item'
