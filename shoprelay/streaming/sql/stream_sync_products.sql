SELECT p.* REPLACE (if(any_insert, p.available_stock, crm.available_stock) AS available_stock)
FROM rebuild_products p
JOIN pending_posts ON id = product_identifier
LEFT JOIN crm_records crm ON object_name = 'product' AND external_id = product_identifier
