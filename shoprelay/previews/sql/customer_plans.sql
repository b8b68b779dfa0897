WITH newest AS (
    SELECT * FROM posts WHERE post_status = 'wcm-active'
    QUALIFY row_number() OVER (PARTITION BY post_author ORDER BY id DESC) = 1
)
SELECT customer_id, post_parent AS plan_id, end_text AS membership_expiration
FROM wc_customer_lookup
LEFT JOIN newest ON post_author = user_id
LEFT JOIN end_dates ON post_id = newest.id
