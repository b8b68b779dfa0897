-- The rows that requeue_missing_members logs, without their open trigger ids.
SELECT customer_id AS id, 'wc_customer_lookup' AS table_name, 'UPDATE' AS operation,
    DATE '2026-01-01' AS created_at, false AS is_processed
FROM wc_customer_lookup
ANTI JOIN crm_records ON object_name = 'member' AND external_id = customer_id
