WITH records AS (
    SELECT 'stored' AS dataset, observation_id AS record_id,
        * EXCLUDE (observation_id, airport_code, observation_date, observation_time)
    FROM weather_observations
    UNION ALL BY NAME
    SELECT 'feed' AS dataset, reading_num AS record_id, avg_temperature, avg_wind_speed, avg_visibility, precipitation
    FROM v_readings
    WHERE valid <> ''
), allowed (column_name, low, high) AS (VALUES
    ('avg_temperature', -60, 130), ('max_temperature', -60, 135), ('min_temperature', -70, 125),
    ('avg_wind_speed', 0, 200), ('max_wind_speed', 0, 300), ('avg_visibility', 0, 50),
    ('precipitation', 0, NULL), ('snow_depth', 0, NULL)
)
SELECT dataset, record_id, column_name, failure_value
FROM (FROM records UNPIVOT (failure_value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, record_id)))))
JOIN allowed USING (column_name)
WHERE failure_value < low OR failure_value > high
