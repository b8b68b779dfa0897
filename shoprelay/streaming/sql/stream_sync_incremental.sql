WITH written AS (
    SELECT object_name, external_id, true AS was_written FROM sync_incremental
    UNION SELECT 'product', id, true FROM catalogue_posts JOIN pending_posts USING (id)
)
SELECT object_name, external_id,
    CASE WHEN was_written IS NULL THEN 'kept'
        WHEN record_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM written FULL JOIN crm_records USING (object_name, external_id)
