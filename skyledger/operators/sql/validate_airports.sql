WITH cells AS (
    SELECT line_num, f.airport_code,
        unnest(['airport_name', 'country', 'latitude', 'longitude']) AS column_name,
        unnest([f.airport_name, f.country, f.latitude, f.longitude]) AS failure_value,
        unnest([true, true, abs(a.latitude) <= 90, abs(a.longitude) <= 180]) AS in_range
    FROM v_offered_airports a JOIN v_airport_fields f USING (line_num)
)
SELECT line_num, airport_code, column_name,
    CASE WHEN failure_value IS NULL THEN 'not_null' WHEN in_range IS NULL THEN 'not_number' ELSE 'range' END
        AS check_name,
    failure_value
FROM cells
WHERE failure_value IS NULL OR in_range IS NOT TRUE
