SELECT l.*, p.post_type, p.post_status, p.post_date, s.label AS status,
    l.order_item_id IN (SELECT id FROM pending_items) AS changed
FROM line_values l
JOIN posts p ON p.id = l.order_id
LEFT JOIN status_labels s ON s.code = p.post_status
