SELECT flight_id, departure_utc, observation_time, avg_temperature, avg_wind_speed, avg_visibility, precipitation
FROM v_departures
LEFT JOIN weather_observations
    ON airport_code = origin_airport AND observation_time BETWEEN departure_utc - INTERVAL 90 MINUTES AND departure_utc
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY observation_time DESC, observation_id DESC) = 1
