SELECT customer_id, state, s.label AS state_label, plan_id,
    if(plan_id IS NULL, 'Guest', p.label) AS plan_label
FROM wc_customer_lookup
JOIN customer_plans USING (customer_id)
LEFT JOIN state_labels s ON s.code = state
LEFT JOIN plan_labels p ON p.code = plan_id
