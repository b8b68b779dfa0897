SELECT post_id, arg_max_null(meta_value, meta_id) AS end_text
FROM postmeta WHERE meta_key = '_end_date' GROUP BY post_id
