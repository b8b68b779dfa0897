SELECT trigger_id, id, created_at, operation
FROM trigger_table WHERE table_name = 'posts' AND NOT is_processed
