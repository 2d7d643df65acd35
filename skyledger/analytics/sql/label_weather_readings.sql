SELECT
    observation_id,
    CASE
        WHEN precipitation > 0 AND avg_temperature < 32 THEN 'Snow'
        WHEN precipitation > 0.1 THEN 'Rain'
        WHEN precipitation > 0 THEN 'Light Rain'
        WHEN avg_visibility < 3 AND avg_visibility <> 0 THEN 'Fog/Low Visibility'
        WHEN avg_temperature < 32 THEN 'Cold/Clear'
        ELSE 'Clear'
    END AS conditions,
    (SELECT band FROM v_bands
        WHERE measure = 'temperature' AND avg_temperature >= low AND avg_temperature < high) AS temp_range,
    (SELECT band FROM v_bands
        WHERE measure = 'visibility' AND avg_visibility >= low AND avg_visibility < high) AS visibility_range,
    (SELECT band FROM v_bands
        WHERE measure = 'wind' AND avg_wind_speed >= low AND avg_wind_speed < high) AS wind_range
FROM weather_observations
