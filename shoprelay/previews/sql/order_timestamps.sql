SELECT id, post_date, strftime(post_date, '%Y-%m-%dT%H:%M:%SZ') AS order_date
FROM posts WHERE post_type = 'shop_order'
