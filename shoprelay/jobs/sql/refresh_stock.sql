WITH stored AS (SELECT * FROM crm_records WHERE object_name = 'product')
SELECT coalesce(product_id, s.external_id) AS external_id, record_id,
    if(product_id IS NULL, s.available_stock, stock_quantity) AS available_stock,
    if(product_id IS NULL, s.synced_on, DATE '2026-01-01') AS synced_on,
    CASE WHEN product_id IS NULL THEN 'kept'
        WHEN record_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM wc_product_meta_lookup FULL JOIN stored s ON s.external_id = product_id
