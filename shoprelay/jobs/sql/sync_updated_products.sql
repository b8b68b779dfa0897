SELECT p.* REPLACE (
        crm.available_stock AS available_stock,
        if(owner.operation = 'UPDATE', p.teacher_id, NULL) AS teacher_id,
        if(owner.operation = 'UPDATE', p.tags, NULL) AS tags
    )
FROM rebuild_products p
JOIN pending_posts own ON own.id = product_identifier AND own.operation = 'UPDATE'
LEFT JOIN pending_posts owner ON owner.id = if(post_parent = 0, product_identifier, post_parent)
LEFT JOIN crm_records crm ON object_name = 'product' AND external_id = product_identifier
