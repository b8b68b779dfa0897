SELECT order_item_id, product_id, variation_id, sold_product AS original_product_id FROM order_lines
