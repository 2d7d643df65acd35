WITH logged AS (
    SELECT source, file_name, count(*) AS entries,
        count(*) FILTER (reject_id IN (SELECT reject_id FROM v_distinct_rejects)) AS refused
    FROM rejected_records
    GROUP BY ALL
)
SELECT source, file_name, status, rows_rejected,
    coalesce(entries, 0) AS logged_rejects,
    coalesce(refused, 0) AS distinct_rejects,
    rows_rejected = distinct_rejects AS rejects_agree,
    rows_processed = rows_loaded + rows_rejected AS counts_add_up
FROM load_runs FULL JOIN logged USING (source, file_name)
