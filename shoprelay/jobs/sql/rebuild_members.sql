SELECT customer_id AS member_id, first_name, last_name, email, city, state_label AS state,
    postcode AS zipcode, primary_phone, street, landmark, plan_label AS plan, member_since,
    membership_expiration, 'Active' AS member_status, 'shop-sync - 2026-01-01' AS source
FROM wc_customer_lookup
JOIN customer_labels USING (customer_id)
JOIN customer_addresses USING (customer_id)
JOIN customer_plans USING (customer_id)
JOIN customer_first_starts USING (customer_id)
