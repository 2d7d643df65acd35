SELECT coalesce(s.file_name, '*') AS file_name, count(*) AS rows_processed, count(*) FILTER (accepted) AS rows_loaded,
    count(*) FILTER (NOT accepted) AS rows_rejected
FROM v_screened s
GROUP BY ROLLUP (s.file_name)
HAVING count(*) > 0
