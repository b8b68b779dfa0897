-- Only the exported fields hold a value before the first sync.
WITH stored AS (
    SELECT object_name, external_id, object_name || '_status' AS field, status AS old_value
    FROM crm_records
    UNION ALL SELECT object_name, external_id, 'member_since', member_since FROM crm_records
    UNION ALL SELECT object_name, external_id, 'item_quantity', quantity::VARCHAR FROM crm_records
    UNION ALL SELECT object_name, external_id, 'refund_amount', refund_amount::VARCHAR
    FROM crm_records
    UNION ALL SELECT object_name, external_id, 'available_stock', available_stock::VARCHAR
    FROM crm_records
),
synced(object_name, external_id, field, new_value) AS (
    SELECT 'member', member_id, 'member_status', member_status FROM stream_sync_members
    UNION ALL SELECT 'member', member_id, 'member_since', member_since FROM stream_sync_members
    UNION ALL SELECT 'order', order_number, 'order_status', order_status FROM sync_orders
    UNION ALL SELECT 'order_item', order_item_id, 'order_item_status', status
    FROM sync_items_then_refunds
    UNION ALL SELECT 'order_item', order_item_id, 'item_quantity', quantity::VARCHAR
    FROM sync_items_then_refunds
    UNION ALL SELECT 'order_item', order_item_id, 'refund_amount', refund_amount::VARCHAR
    FROM sync_items_then_refunds
    UNION ALL SELECT 'product', product_identifier, 'available_stock', available_stock::VARCHAR
    FROM sync_new_products
)
SELECT * FROM stored JOIN synced USING (object_name, external_id, field)
WHERE old_value IS NOT NULL AND old_value IS DISTINCT FROM new_value
