WITH log AS (
    SELECT *, created_at < max(created_at) OVER (ORDER BY trigger_id) AS is_late FROM trigger_table
)
SELECT table_name, operation, count(*) AS total_rows,
    count(*) FILTER (NOT is_processed) AS pending_rows,
    count(DISTINCT id) FILTER (NOT is_processed) AS pending_keys,
    min(created_at) FILTER (NOT is_processed) AS oldest_pending,
    DATE '2026-01-01' - oldest_pending AS lag_days,
    count(*) FILTER (is_late) AS late_rows
FROM log GROUP BY table_name, operation
