WITH lost AS (
    SELECT * FROM order_lines SEMI JOIN lost_items USING (order_item_id) WHERE NOT is_refund
),
written AS (
    SELECT 'order_item' AS object_name, order_item_id AS external_id, status, total FROM lost
    UNION ALL
    SELECT 'order', order_number, order_status, order_total_value FROM rebuild_orders
    WHERE order_number IN (SELECT order_id FROM lost)
)
SELECT written.*, record_id IS NULL AS created
FROM written LEFT JOIN crm_records USING (object_name, external_id)
