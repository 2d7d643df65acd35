-- Every raw flight field read as a number.
SELECT
    file_name,
    row_num,
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS(* EXCLUDE (file_name, row_num)),
        '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
    ) AS DOUBLE), 'inf'), '-inf')
FROM flight_feed
