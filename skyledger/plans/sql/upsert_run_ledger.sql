SELECT
    file_name,
    source,
    if(run_id IS NULL, n.rows_processed, r.rows_processed) AS rows_processed,
    coalesce(n.rows_loaded, r.rows_loaded) AS rows_loaded,
    coalesce(n.rows_rejected, r.rows_rejected) AS rows_rejected,
    if(n.rows_processed IS NULL, status, 'completed') AS status,
    coalesce(started_at, TIMESTAMP '2025-06-01 00:00:00') AS started_at,
    if(n.rows_processed IS NULL, completed_at, TIMESTAMP '2025-06-01 01:00:00') AS completed_at,
    error_message
FROM load_runs r FULL JOIN (SELECT *, 'flights' AS source FROM v_pending_counts) n USING (file_name, source)
