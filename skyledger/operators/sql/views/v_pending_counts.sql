-- What the ledger is told about each pending file.
SELECT file_name, count(*) AS rows_processed, count(*) FILTER (accepted) AS rows_loaded,
    count(*) FILTER (NOT accepted) AS rows_rejected
FROM v_screened
WHERE pending
GROUP BY ALL
