WITH cells AS (
    FROM flight_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name, row_num))))
), parsed AS (
    SELECT file_name, column_name, if(coalesce(cell, '') IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, cell) AS present,
        nullif(nullif(try_cast(regexp_extract(
            cell,
            '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
        ) AS DOUBLE), 'inf'), '-inf') AS n
    FROM cells
)
SELECT
    file_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(present) AS missing_count,
    count(DISTINCT present) AS distinct_count,
    count(*) FILTER (present <> regexp_replace(present, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
        AS padded_count,
    max(length(present))::INTEGER AS max_length,
    count(n) AS number_count,
    min(n) AS min_number,
    max(n) AS max_number
FROM parsed
GROUP BY ALL
