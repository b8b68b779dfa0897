SELECT p.id::VARCHAR AS id, coalesce(strftime(p.post_date, '%Y-%m-%d'), '') AS post_date,
    post_title, post_excerpt, coalesce(l.max_price::VARCHAR, '') AS max_price
FROM posts p LEFT JOIN wc_product_meta_lookup l ON l.product_id = p.id
