SELECT order_id, list(order_item_id ORDER BY order_item_id) AS order_item_ids, count(*) AS n_items,
    order_id IN (SELECT external_id FROM crm_records WHERE object_name = 'order') AS order_stored
FROM lost_items GROUP BY order_id
