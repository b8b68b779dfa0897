SELECT user_id, min(start_text) AS member_since FROM membership_posts GROUP BY user_id
