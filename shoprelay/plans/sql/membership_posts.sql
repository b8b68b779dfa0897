SELECT p.id AS membership_id, p.post_author AS user_id, p.post_parent AS plan_id,
    min(m.meta_value) AS start_text,
    min(r.datetime) AS starts_at
FROM posts p
JOIN postmeta m ON m.post_id = p.id AND m.meta_key = '_start_date'
LEFT JOIN text_readings r ON r.text = m.meta_value
WHERE p.post_type = 'wc_user_membership'
GROUP BY ALL
