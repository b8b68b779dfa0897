WITH written AS (
    SELECT 'member' AS object_name, member_id AS external_id FROM sync_members
    UNION SELECT 'member', customer_id FROM holders_of_changed_memberships
    UNION SELECT 'order', id FROM order_statuses JOIN pending_posts USING (id)
    UNION SELECT 'product', id FROM catalogue_posts JOIN pending_posts USING (id)
        WHERE operation IN ('INSERT', 'UPDATE')
    UNION SELECT 'teacher', teacher_id FROM sync_teachers
    UNION SELECT 'order_item', order_item_id FROM sync_order_items
    UNION SELECT 'order_item', order_item_id FROM refund_patches
)
SELECT object_name, external_id, record_id IS NULL AS created
FROM written LEFT JOIN crm_records USING (object_name, external_id)
