-- What load_prices_audited returns, without the JSON text, whose layout is open.
SELECT product_identifier, name, coalesce(p.post_date, '') AS post_date,
    coalesce(p.regular_price::VARCHAR, '') AS regular_price, record_id IS NULL AS created
FROM rebuild_products p
JOIN pending_posts ON id = product_identifier
LEFT JOIN crm_records ON object_name = 'product' AND external_id = product_identifier
