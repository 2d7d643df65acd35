-- Each flight that has weather at its origin in its scheduled hour, with that weather and its bands.
SELECT
    f.*,
    w.temperature, w.wind_speed, w.visibility, w.precipitation, w.conditions,
    (SELECT band FROM v_bands
        WHERE measure = 'temperature' AND temperature >= low AND temperature < high) AS temp_range,
    (SELECT band FROM v_bands
        WHERE measure = 'visibility' AND visibility >= low AND visibility < high) AS visibility_range,
    (SELECT band FROM v_bands
        WHERE measure = 'wind' AND wind_speed >= low AND wind_speed < high) AS wind_range
FROM v_flights f
JOIN v_hourly w ON w.airport_code = f.origin_airport AND w.observation_date = f.flight_date AND w.hour = f.dep_hour
