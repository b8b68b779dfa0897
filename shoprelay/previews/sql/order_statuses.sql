SELECT id, post_status, label AS order_status
FROM posts JOIN status_labels ON code = post_status
WHERE post_type = 'shop_order'
