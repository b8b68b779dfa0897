SELECT object_name, external_id FROM sync_incremental
