WITH owned AS (
    SELECT id, if(post_parent = 0, id, post_parent) AS owner_id
    FROM posts SEMI JOIN catalogue_posts USING (id)
)
SELECT id, owner_id, teacher_id, tags
FROM owned
LEFT JOIN post_teachers t ON t.object_id = owner_id
LEFT JOIN post_tags g ON g.object_id = owner_id
