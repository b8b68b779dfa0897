SELECT p.id AS product_identifier, max_price AS regular_price, stock_quantity AS available_stock,
    if(owner.id IS NULL, NULL, i.teacher_id) AS teacher_id,
    if(owner.id IS NULL, NULL, i.tags) AS tags,
    category, day_of_week, trimester, year
FROM product_prices p
JOIN pending_posts own ON own.id = p.id
JOIN product_inheritance i ON i.id = p.id
LEFT JOIN pending_posts owner ON owner.id = i.owner_id
LEFT JOIN facets_by_site ON object_id = p.id AND site = 'staging'
