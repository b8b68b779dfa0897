WITH RECURSIVE shop_records AS (
    SELECT 'member' AS object_name, customer_id AS external_id FROM wc_customer_lookup
    UNION SELECT 'order', id FROM order_statuses
    UNION SELECT 'product', id FROM catalogue_posts
    UNION SELECT 'teacher', term_id FROM teacher_list
),
product_owners AS (
    SELECT id, post_parent, if(post_parent = 0, id, post_parent) AS object_id
    FROM posts SEMI JOIN catalogue_posts USING (id)
),
pointers AS (
    SELECT 'order_item' AS object_name, order_item_id AS external_id,
        unnest(['order', 'product']) AS to_object, unnest([order_id, sold_product]) AS to_id
    FROM order_lines WHERE NOT is_refund
    UNION SELECT 'order', id, 'member', member_id
    FROM order_statuses JOIN order_members USING (id) WHERE user_id != 0
    UNION SELECT 'product', id, 'product', post_parent FROM product_owners
    UNION SELECT 'product', id, 'teacher', teacher_id
    FROM product_owners JOIN post_teachers USING (object_id)
),
walks AS (
    SELECT object_name, external_id, [object_name || external_id] AS visited FROM crm_records
    UNION ALL
    SELECT to_object, to_id, list_append(visited, to_object || to_id)
    FROM walks JOIN pointers USING (object_name, external_id)
    WHERE to_id != 0 AND NOT list_contains(visited, to_object || to_id)
)
SELECT w.object_name, w.external_id, (min(len(visited)) - 1)::INT AS depth,
    count(s.external_id) > 0 AS loaded
FROM walks w LEFT JOIN shop_records s USING (object_name, external_id)
GROUP BY w.object_name, w.external_id
HAVING depth > 0
