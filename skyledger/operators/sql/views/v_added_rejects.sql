-- The rows that a load of the pending files adds to the quarantine table.
SELECT 'flights' AS source, file_name, row_num, raw_data, rejection_reason
FROM v_screened ANTI JOIN (FROM rejected_records WHERE source = 'flights') USING (file_name, row_num)
WHERE pending AND NOT accepted
