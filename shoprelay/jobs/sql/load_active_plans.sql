WITH sent AS (
    SELECT id AS post_id, label AS plan,
        (SELECT min(customer_id) FROM wc_customer_lookup WHERE user_id = post_author) AS member_id
    FROM posts LEFT JOIN plan_labels ON code = post_parent
    WHERE post_status = 'wcm-active'
),
judged AS (
    SELECT *,
        CASE WHEN member_id IS NULL THEN 'missing_key'
            WHEN count(*) OVER (PARTITION BY member_id) > 1 THEN 'duplicate_key' END AS error
    FROM sent
)
SELECT post_id, member_id, plan, error IS NULL AS accepted, error,
    if(error IS NULL, record_id IS NULL, NULL) AS created
FROM judged LEFT JOIN crm_records ON object_name = 'member' AND external_id = member_id
