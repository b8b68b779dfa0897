SELECT id AS product_identifier, post_title AS name, guid AS product_page_url,
    post_type AS product_type, post_parent, max_price AS regular_price,
    stock_quantity AS available_stock, teacher_id, tags, category, day_of_week, trimester, year,
    strftime(p.post_date, '%Y-%m-%d') AS post_date,
    strftime(p.post_date::DATE, '%H:%M:%S') AS post_time,
    false AS did_not_run, 'shop-sync - 2026-01-01' AS source
FROM posts p
JOIN product_prices USING (id)
JOIN product_inheritance USING (id)
JOIN product_facets USING (id)
