WITH cells AS (
    FROM (
        SELECT file_name, row_num, flightdate, reporting_airline, flight_number_reporting_airline, origin, dest,
            depdelay, arrdelay, cancelled, diverted, distance, airtime
        FROM v_flight_files
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name, row_num))))
), parsed AS (
    SELECT *, if(coalesce(cell, '') IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, cell) AS failure_value,
        nullif(nullif(try_cast(regexp_extract(
            cell,
            '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
        ) AS DOUBLE), 'inf'), '-inf') AS n
    FROM cells
), checked AS (
    SELECT *, CASE
        WHEN failure_value IS NULL THEN
            if(column_name IN ('flightdate', 'reporting_airline', 'origin', 'dest', 'cancelled', 'diverted'),
                'not_null', NULL)
        WHEN column_name = 'flightdate' THEN NULL
        WHEN column_name = 'reporting_airline' THEN if(length(cell) BETWEEN 2 AND 10, NULL, 'length')
        WHEN column_name IN ('origin', 'dest') THEN if(length(cell) BETWEEN 3 AND 5, NULL, 'length')
        WHEN n IS NULL THEN 'not_number'
        WHEN column_name IN ('cancelled', 'diverted') THEN if(n IN (0, 1), NULL, 'membership')
        WHEN column_name IN ('depdelay', 'arrdelay') THEN if(n BETWEEN -150 AND 5000, NULL, 'range')
        WHEN n <= 0 OR (column_name = 'airtime' AND n >= 1500) THEN 'range'
    END AS check_name
    FROM parsed
)
SELECT file_name, row_num, column_name, check_name, failure_value FROM checked WHERE check_name IS NOT NULL
