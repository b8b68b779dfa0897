SELECT id, post_date, strftime(post_date, '%Y-%m-%d') AS completed_date
FROM posts WHERE post_type = 'shop_order'
