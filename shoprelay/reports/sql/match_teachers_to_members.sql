SELECT term_id AS teacher_id, first_name, last_name, count(customer_id) AS n_matches,
    min(customer_id) AS member_id, count(customer_id) > 0 AS also_a_member
FROM teacher_name_parts LEFT JOIN name_matches USING (term_id)
GROUP BY ALL
