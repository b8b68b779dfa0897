SELECT table_name, id, first_trigger_id, last_trigger_id, operation, last_created_at, n_changes
FROM pending_keys
