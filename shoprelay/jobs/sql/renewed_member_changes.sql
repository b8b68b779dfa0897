-- The rows that requeue_renewed_members logs, without their open trigger ids.
SELECT customer_id AS id, 'wc_customer_lookup' AS table_name, 'UPDATE' AS operation,
    DATE '2026-01-01' AS created_at, false AS is_processed
FROM wc_customer_lookup
WHERE user_id IN (
    SELECT post_author FROM posts WHERE post_type = 'wc_user_membership'
    GROUP BY post_author HAVING count(*) > 1 AND bool_or(post_status = 'wcm-active')
)
