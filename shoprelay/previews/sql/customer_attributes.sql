SELECT customer_id,
    max(latest_value) FILTER (meta_key = 'billing_phone') AS billing_phone,
    max(latest_value) FILTER (meta_key = 'billing_address_1') AS billing_address_1,
    max(latest_value) FILTER (meta_key = 'billing_address_2') AS billing_address_2,
    max(latest_value) FILTER (meta_key = 'shipping_address_1') AS shipping_address_1,
    max(latest_value) FILTER (meta_key = 'shipping_address_2') AS shipping_address_2
FROM wc_customer_lookup
LEFT JOIN meta_values ON meta_table = 'usermeta' AND owner_id = user_id
GROUP BY customer_id
