WITH checked(code_list, id, code, listed) AS (
    SELECT 'state', customer_id, state, state IN (SELECT code FROM state_labels)
    FROM wc_customer_lookup
    UNION ALL
    SELECT 'plan', id, post_parent::VARCHAR, post_parent IN (SELECT code FROM plan_labels)
    FROM posts WHERE post_status = 'wcm-active'
    UNION ALL
    SELECT 'order_status', id, post_status, post_status IN (SELECT code FROM status_labels)
    FROM posts WHERE post_type = 'shop_order'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY code_list) AS n_checked FROM checked)
SELECT code_list, code, count(*) AS n_rows, min(id) AS example_id,
    count(*) / max(n_checked) AS share
FROM counted WHERE NOT listed GROUP BY code_list, code
