-- Every raw station reading, typed and in warehouse units.
WITH numbers AS (
    SELECT reading_num, station, valid, nullif(nullif(try_cast(regexp_extract(
        COLUMNS(* EXCLUDE (reading_num, station, valid)),
        '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
    ) AS DOUBLE), 'inf'), '-inf')
    FROM weather_feed
)
SELECT
    reading_num,
    station,
    valid,
    CASE WHEN regexp_full_match(valid, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]') AND valid >= '0001'
        THEN try_cast(valid || ':00' AS TIMESTAMP) END AS observation_time,
    tmpf AS avg_temperature,
    dwpf AS dew_point,
    relh AS humidity,
    round((sknt * 1.15078)::DECIMAL(28, 10), 1)::DOUBLE AS avg_wind_speed,
    vsby AS avg_visibility,
    p01i AS precipitation,
    CASE
        WHEN precipitation > 0 AND avg_temperature < 32 THEN 'Snow'
        WHEN precipitation > 0.1 THEN 'Rain'
        WHEN precipitation > 0 THEN 'Light Rain'
        WHEN avg_visibility < 3 AND avg_visibility <> 0 THEN 'Fog/Low Visibility'
        WHEN avg_temperature < 32 THEN 'Cold/Clear'
        ELSE 'Clear'
    END AS conditions
FROM numbers
