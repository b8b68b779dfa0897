WITH judged AS (
    SELECT k.table_name, k.id,
        CASE k.table_name
            WHEN 'wc_customer_lookup' THEN CASE
                WHEN k.id NOT IN (SELECT customer_id FROM wc_customer_lookup) THEN 'missing_row' END
            WHEN 'posts' THEN CASE
                WHEN p.id IS NULL THEN 'missing_row'
                WHEN p.post_type IN ('product', 'product_variation') THEN NULL
                WHEN p.post_type = 'shop_order' THEN
                    if(p.id IN (SELECT id FROM order_statuses), NULL, 'unlisted_status')
                WHEN p.post_type = 'wc_user_membership' THEN CASE
                    WHEN p.post_author IN (SELECT user_id FROM wc_customer_lookup) THEN NULL
                    ELSE 'missing_member' END
                ELSE 'wrong_type' END
            WHEN 'woocommerce_order_items' THEN CASE
                WHEN i.order_item_id IS NULL THEN 'missing_row'
                WHEN i.order_item_type != 'line_item' THEN 'wrong_type'
                WHEN i.order_id NOT IN (SELECT id FROM posts) THEN 'missing_order' END
            WHEN 'term_taxonomy' THEN CASE
                WHEN k.id NOT IN (SELECT term_id FROM terms) THEN 'missing_row'
                WHEN k.id NOT IN (SELECT term_id FROM teacher_list) THEN 'wrong_type' END
            ELSE 'unrouted' END AS reason,
        n_changes, first_created_at AS oldest
    FROM pending_keys k
    LEFT JOIN posts p ON p.id = k.id
    LEFT JOIN woocommerce_order_items i ON i.order_item_id = k.id
)
SELECT * FROM judged WHERE reason IS NOT NULL
