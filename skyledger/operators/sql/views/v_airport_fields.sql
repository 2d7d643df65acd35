-- The 14 text fields of each line of the airport list that is not blank.
WITH split AS (
    SELECT line_num, [
        if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM airport_feed
    WHERE regexp_replace(line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') <> ''
), present AS (
    SELECT line_num, [if(cell IN ('', '\N', 'NA', 'N/A', 'NULL', 'NaN'), NULL, cell) FOR cell IN cells] AS f FROM split
)
SELECT line_num, f[1] AS id, f[2] AS airport_name, f[3] AS city, f[4] AS country, f[5] AS airport_code, f[6] AS icao,
    f[7] AS latitude, f[8] AS longitude, f[9] AS altitude, f[10] AS tz_offset, f[11] AS dst, f[12] AS timezone,
    f[13] AS type, f[14] AS source
FROM present
