SELECT customer_id, billing_phone AS primary_phone,
    coalesce(billing_address_1, shipping_address_1) AS street,
    coalesce(billing_address_2, shipping_address_2) AS landmark
FROM customer_attributes
