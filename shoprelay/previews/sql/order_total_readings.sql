SELECT meta_id, meta_value, amount
FROM postmeta LEFT JOIN text_readings ON text = meta_value
WHERE meta_key = '_order_total'
