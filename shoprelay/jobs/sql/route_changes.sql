WITH routes(table_name, handler, only_operation) AS (
    VALUES ('wc_customer_lookup', 'members', NULL),
        ('woocommerce_order_items', 'order_items', NULL),
        ('term_taxonomy', 'teachers', NULL), ('posts', 'orders', NULL),
        ('posts', 'members_from_posts', NULL), ('posts', 'new_products', 'INSERT'),
        ('posts', 'updated_products', 'UPDATE')
)
SELECT handler, id, table_name, operation
FROM pending_keys JOIN routes USING (table_name)
WHERE operation = coalesce(only_operation, operation)
