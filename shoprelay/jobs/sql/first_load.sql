SELECT 'member' AS object_name, member_id AS external_id FROM rebuild_members
UNION ALL SELECT 'order', order_number FROM rebuild_orders
UNION ALL SELECT 'order_item', order_item_id FROM rebuild_order_items
UNION ALL SELECT 'product', product_identifier FROM rebuild_products
UNION ALL SELECT 'teacher', teacher_id FROM rebuild_teachers
