SELECT t.term_id, c.customer_id
FROM teacher_name_parts t
JOIN wc_customer_lookup c
    ON strip_accents(lower(rtrim(c.first_name, ' '))) = strip_accents(lower(t.first_name))
    AND strip_accents(lower(rtrim(c.last_name, ' '))) = strip_accents(lower(t.last_name))
