WITH pointers(from_column, kind, missing_id) AS (
    SELECT 'postmeta.post_id', 'post', post_id FROM postmeta
    UNION ALL SELECT 'posts.post_parent', 'post', post_parent FROM posts
    UNION ALL SELECT 'woocommerce_order_items.order_id', 'post', order_id
        FROM woocommerce_order_items
    UNION ALL SELECT 'wc_product_meta_lookup.product_id', 'post', product_id
        FROM wc_product_meta_lookup
    UNION ALL SELECT 'term_relationships.object_id', 'post', object_id FROM term_relationships
    UNION ALL SELECT 'woocommerce_order_itemmeta.order_item_id', 'item', order_item_id
        FROM woocommerce_order_itemmeta
    UNION ALL SELECT 'usermeta.user_id', 'user', user_id FROM usermeta
    UNION ALL SELECT 'posts.post_author', 'user', post_author FROM posts
    UNION ALL SELECT 'term_relationships.term_taxonomy_id', 'entry', term_taxonomy_id
        FROM term_relationships
    UNION ALL SELECT 'term_taxonomy.term_id', 'term', term_id FROM term_taxonomy
    UNION ALL SELECT 'term_taxonomy.parent', 'term', parent FROM term_taxonomy
),
present(kind, missing_id) AS (
    SELECT 'post', id FROM posts
    UNION ALL SELECT 'item', order_item_id FROM woocommerce_order_items
    UNION ALL SELECT 'user', user_id FROM wc_customer_lookup
    UNION ALL SELECT 'entry', term_taxonomy_id FROM term_taxonomy
    UNION ALL SELECT 'term', term_id FROM terms
)
SELECT from_column, missing_id, count(*) AS n_rows
FROM pointers ANTI JOIN present USING (kind, missing_id)
WHERE missing_id != 0
GROUP BY ALL
