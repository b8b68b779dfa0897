SELECT meta_table, owner_id,
    map(list(meta_key ORDER BY meta_key), list(latest_value ORDER BY meta_key)) AS attributes,
    sum(n_rows)::BIGINT AS n_rows
FROM meta_values GROUP BY meta_table, owner_id
