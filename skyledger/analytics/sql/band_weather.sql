SELECT
    airport_code,
    observation_date,
    hour,
    (SELECT band FROM v_bands
        WHERE measure = 'temperature' AND temperature >= low AND temperature < high) AS temp_range,
    (SELECT band FROM v_bands
        WHERE measure = 'visibility' AND visibility >= low AND visibility < high) AS visibility_range,
    (SELECT band FROM v_bands
        WHERE measure = 'wind' AND wind_speed >= low AND wind_speed < high) AS wind_range
FROM v_hourly
