-- Every raw flight field read as a string.
SELECT
    file_name,
    row_num,
    CASE WHEN NOT coalesce(COLUMNS(* EXCLUDE (file_name, row_num)), '') IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN
        regexp_replace(COLUMNS(* EXCLUDE (file_name, row_num)), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    END
FROM flight_feed
