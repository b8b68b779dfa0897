SELECT table_name, id,
    min(trigger_id) AS first_trigger_id,
    max(trigger_id) AS last_trigger_id,
    arg_min(operation, trigger_id) AS operation,
    bool_or(operation = 'INSERT') AS any_insert,
    min(created_at) AS first_created_at,
    max(created_at) AS last_created_at,
    count(*) AS n_changes
FROM trigger_table
WHERE NOT is_processed
GROUP BY table_name, id
