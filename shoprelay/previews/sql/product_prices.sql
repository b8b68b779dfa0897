SELECT id, max_price, stock_quantity
FROM catalogue_posts LEFT JOIN wc_product_meta_lookup ON product_id = id
