SELECT table_name, created_at, count(*) AS n_changes,
    count(*) FILTER (operation = 'INSERT') AS n_inserts,
    count(*) FILTER (operation = 'UPDATE') AS n_updates,
    count(*) FILTER (NOT is_processed) AS n_pending
FROM trigger_table GROUP BY ALL
