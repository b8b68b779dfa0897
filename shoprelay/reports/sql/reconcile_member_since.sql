SELECT member_id, crm.member_since AS stored_since, p.member_since AS expected_since,
    s.datetime::DATE - e.datetime::DATE AS days_off
FROM member_since_patches p
JOIN crm_records crm ON object_name = 'member' AND external_id = member_id
LEFT JOIN text_readings s ON s.text = crm.member_since
LEFT JOIN text_readings e ON e.text = p.member_since
WHERE crm.member_since IS DISTINCT FROM p.member_since
