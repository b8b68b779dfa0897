SELECT order_id, list(order_item_id ORDER BY order_item_id) AS order_item_ids, count(*) AS n_items
FROM woocommerce_order_items WHERE order_item_type = 'line_item'
GROUP BY order_id
