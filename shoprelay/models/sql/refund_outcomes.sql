-- The examples of learn_refund_risk, with their strongest single feature.
SELECT id AS order_number, created_via AS strongest,
    id IN (SELECT post_parent FROM posts WHERE post_type = 'shop_order_refund') AS refunded,
    if(post_date < '2025-01-01', 'learn', 'score') AS purpose
FROM posts JOIN order_attribute_texts USING (id)
WHERE post_date IS NOT NULL
