SELECT observation_id, airport_code, observation_time
FROM weather_observations
WHERE length(airport_code) NOT BETWEEN 3 AND 5
