WITH RECURSIVE cleaned AS (
    SELECT customer_id, lower(trim(email, ' ')) AS address,
        regexp_replace(billing_phone, '[^0-9]', '', 'g') AS digits
    FROM wc_customer_lookup JOIN customer_attributes USING (customer_id)
),
contacts AS (
    SELECT customer_id, address AS contact FROM cleaned WHERE contains(address, '@')
    UNION ALL
    SELECT customer_id, digits FROM cleaned WHERE length(digits) >= 7 AND trim(digits, '0') != ''
),
reached(member_id, other_id) AS (
    SELECT customer_id, customer_id FROM wc_customer_lookup
    UNION
    SELECT member_id, b.customer_id
    FROM reached JOIN contacts a ON a.customer_id = other_id JOIN contacts b USING (contact)
)
SELECT member_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY member_id
