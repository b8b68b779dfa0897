SELECT external_id AS order_number, false AS appended, status AS order_status
FROM crm_records WHERE object_name = 'order'
UNION ALL
SELECT id, true, order_status FROM order_statuses JOIN pending_posts USING (id)
