SELECT 'usermeta' AS meta_table, umeta_id AS meta_id, user_id AS owner_id, meta_key, meta_value
FROM usermeta
UNION ALL SELECT 'postmeta', meta_id, post_id, meta_key, meta_value FROM postmeta
UNION ALL SELECT 'woocommerce_order_itemmeta', meta_id, order_item_id, meta_key, meta_value
FROM woocommerce_order_itemmeta
