SELECT * FROM sync_members UNION SELECT * FROM sync_members_from_posts
