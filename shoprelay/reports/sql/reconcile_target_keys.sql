WITH expected(object_name, external_id) AS (
    SELECT 'member', customer_id FROM wc_customer_lookup
    UNION ALL SELECT 'order', id FROM order_statuses
    UNION ALL SELECT 'product', id FROM catalogue_posts
    UNION ALL SELECT 'teacher', term_id FROM teacher_list
    UNION ALL SELECT 'order_item', order_item_id FROM order_lines WHERE NOT is_refund
),
logged_as(object_name, table_name) AS (
    VALUES ('member', 'wc_customer_lookup'), ('order', 'posts'), ('product', 'posts'),
        ('teacher', 'term_taxonomy'), ('order_item', 'woocommerce_order_items')
),
problems AS (
    SELECT *, 'missing' AS problem
    FROM expected ANTI JOIN crm_records USING (object_name, external_id)
    UNION ALL
    SELECT object_name, external_id, 'surplus'
    FROM crm_records ANTI JOIN expected USING (object_name, external_id)
)
SELECT object_name, external_id, problem, k.id IS NOT NULL AS has_pending
FROM problems
JOIN logged_as l USING (object_name)
LEFT JOIN pending_keys k ON k.table_name = l.table_name AND k.id = external_id
