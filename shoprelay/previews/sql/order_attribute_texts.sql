SELECT id,
    max(meta_value) FILTER (meta_key = '_customer_user') AS user_id,
    max(meta_value) FILTER (meta_key = '_order_total') AS order_total,
    max(meta_value) FILTER (meta_key = '_transaction_id') AS transaction_id,
    max(meta_value) FILTER (meta_key = '_created_via') AS created_via,
    max(meta_value) FILTER (meta_key = '_payment_method') AS payment_method
FROM posts LEFT JOIN postmeta ON post_id = id
WHERE post_type = 'shop_order'
GROUP BY id
