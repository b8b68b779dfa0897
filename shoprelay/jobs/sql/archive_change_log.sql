SELECT if(is_processed AND DATE '2026-01-01' - created_at > 365, 'archive', 'live') AS store,
    table_name, strftime(created_at, '%Y-%m') AS log_month,
    count(*) AS n_rows, count(*) FILTER (NOT is_processed) AS n_pending,
    min(trigger_id) AS min_trigger_id, max(trigger_id) AS max_trigger_id
FROM trigger_table GROUP BY ALL
