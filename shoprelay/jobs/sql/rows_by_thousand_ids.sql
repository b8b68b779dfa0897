SELECT table_name, id // 1000 AS id_block, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'wc_customer_lookup' AS table_name, customer_id AS id FROM wc_customer_lookup
    UNION ALL SELECT 'posts', id FROM posts
    UNION ALL SELECT 'woocommerce_order_items', order_item_id FROM woocommerce_order_items
    UNION ALL SELECT 'wc_product_meta_lookup', product_id FROM wc_product_meta_lookup
    UNION ALL SELECT 'term_relationships', object_id FROM term_relationships
    UNION ALL SELECT meta_table, owner_id FROM meta_rows
)
GROUP BY ALL
