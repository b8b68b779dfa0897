SELECT id, post_type, post_status, post_title
FROM posts WHERE post_type IN ('product', 'product_variation')
