SELECT p.* REPLACE (
        if(owner.operation = 'INSERT', p.teacher_id, NULL) AS teacher_id,
        if(owner.operation = 'INSERT', p.tags, NULL) AS tags
    )
FROM rebuild_products p
JOIN pending_posts own ON own.id = product_identifier AND own.operation = 'INSERT'
LEFT JOIN pending_posts owner ON owner.id = if(post_parent = 0, product_identifier, post_parent)
