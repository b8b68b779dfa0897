WITH loaded AS (
    SELECT 'wc_customer_lookup' AS table_name, customer_id AS id FROM wc_customer_lookup
    UNION ALL SELECT 'posts', id FROM order_statuses
)
SELECT trigger_id, t.id, t.table_name,
    t.is_processed OR l.id IS NOT NULL AS is_processed,
    NOT t.is_processed AND l.id IS NOT NULL AS acked_now
FROM trigger_table t LEFT JOIN loaded l ON l.table_name = t.table_name AND l.id = t.id
