SELECT customer_id
FROM wc_customer_lookup
WHERE user_id IN (
    SELECT post_author FROM posts SEMI JOIN pending_posts USING (id)
    WHERE post_type = 'wc_user_membership'
)
