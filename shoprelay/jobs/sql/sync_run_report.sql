WITH loads(table_name, object_name) AS (
    VALUES ('wc_customer_lookup', 'member'), ('posts', 'order'), ('posts', 'product'),
        ('woocommerce_order_items', 'order_item'), ('woocommerce_order_itemmeta', 'order_item'),
        ('term_taxonomy', 'teacher')
),
sendable AS (
    SELECT 'member' AS object_name, customer_id AS id FROM wc_customer_lookup
    UNION ALL SELECT 'order', id FROM order_statuses
    UNION ALL SELECT 'product', id FROM catalogue_posts
    UNION ALL SELECT 'order_item', order_item_id FROM woocommerce_order_items
        WHERE order_item_type = 'line_item'
    UNION ALL SELECT 'teacher', term_id FROM teacher_list
)
SELECT l.table_name, l.object_name,
    coalesce(sum(k.n_changes), 0)::BIGINT AS changes_read,
    count(k.id) AS keys_read,
    count(s.id) AS records_sent,
    count(s.id) FILTER (c.record_id IS NULL) AS records_new
FROM loads l
LEFT JOIN pending_keys k ON k.table_name = l.table_name
LEFT JOIN sendable s ON s.object_name = l.object_name AND s.id = k.id
LEFT JOIN crm_records c ON c.object_name = s.object_name AND c.external_id = s.id
GROUP BY ALL
