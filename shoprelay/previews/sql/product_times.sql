SELECT id, post_date, strftime(post_date, '%H:%M:%S') AS post_time
FROM posts SEMI JOIN catalogue_posts USING (id)
