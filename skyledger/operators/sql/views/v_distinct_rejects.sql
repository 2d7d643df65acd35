-- Each quarantined row once.
SELECT *
FROM rejected_records
QUALIFY row_num IS NULL OR row_number() OVER (PARTITION BY source, file_name, row_num ORDER BY reject_id) = 1
