SELECT id, post_type, post_status, post_title FROM posts SEMI JOIN pending_posts USING (id)
