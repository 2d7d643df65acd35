-- Flights with origin weather, and the destination's weather in the same hour where there is any.
SELECT
    flight_id, flight_date, origin_airport, dest_airport, dep_hour,
    f.temperature AS origin_temperature, f.wind_speed AS origin_wind_speed,
    f.visibility AS origin_visibility, f.precipitation AS origin_precipitation,
    w.airport_code IS NOT NULL AS has_dest_weather,
    w.temperature AS dest_temperature, w.wind_speed AS dest_wind_speed,
    w.visibility AS dest_visibility, w.precipitation AS dest_precipitation
FROM v_departure_weather f
LEFT JOIN v_hourly w ON w.airport_code = f.dest_airport AND w.observation_date = f.flight_date AND w.hour = f.dep_hour
