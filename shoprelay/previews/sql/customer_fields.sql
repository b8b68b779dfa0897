SELECT customer_id AS member_id, first_name, last_name, email, city, state, postcode AS zipcode
FROM wc_customer_lookup
