SELECT object_name, count(created) AS n_accepted, count(*) FILTER (created) AS n_created,
    if(object_name = 'order_item', (
        SELECT count(*) FROM order_lines WHERE changed AND is_refund AND refunded_item_id IS NULL
    ), 0) AS n_rejected
FROM (SELECT unnest(['member', 'order', 'order_item', 'product', 'teacher']) AS object_name)
LEFT JOIN sync_incremental USING (object_name)
GROUP BY object_name
