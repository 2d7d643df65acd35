-- The lines of the airport list with their numeric fields read.
WITH numbers AS (
    SELECT line_num, nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^(id|latitude|longitude|altitude|tz_offset)$'),
        '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
    ) AS DOUBLE), 'inf'), '-inf')
    FROM v_airport_fields
)
SELECT f.* REPLACE (
    try_cast(trunc(n.id) AS INTEGER) AS id, n.latitude AS latitude, n.longitude AS longitude,
    try_cast(trunc(n.altitude) AS INTEGER) AS altitude, n.tz_offset AS tz_offset
)
FROM v_airport_fields f JOIN numbers n USING (line_num)
