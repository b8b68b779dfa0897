SELECT customer_id AS member_id, membership_id, row_number() OVER history AS seq, plan_id,
    starts_at, datetime AS ends_at,
    lag(plan_id) OVER history AS previous_plan_id,
    starts_at::DATE - lag(datetime::DATE) OVER history AS gap_days
FROM wc_customer_lookup
JOIN membership_posts USING (user_id)
LEFT JOIN end_dates ON post_id = membership_id
LEFT JOIN text_readings ON text = end_text
WHERE starts_at IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY starts_at, membership_id)
