SELECT external_id AS order_item_id, status AS order_item_status, quantity AS item_quantity,
    refund_amount
FROM crm_records WHERE object_name = 'order_item'
