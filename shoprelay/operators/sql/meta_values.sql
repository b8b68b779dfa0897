SELECT meta_table, owner_id, meta_key,
    count(*) AS n_rows,
    count(DISTINCT meta_value) AS n_values,
    arg_max_null(meta_value, meta_id) AS latest_value,
    max(meta_value) AS greatest_value
FROM meta_rows
WHERE meta_key IS NOT NULL
GROUP BY ALL
