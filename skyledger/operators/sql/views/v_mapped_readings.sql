-- The typed readings of mapped stations that have a readable time, whether the airport is known or not.
SELECT reading_num, airport_code, observation_time, observation_time::DATE AS observation_date,
    avg_temperature, avg_wind_speed, avg_visibility, precipitation, conditions
FROM v_readings JOIN station_map ON station = station_id
WHERE observation_time IS NOT NULL
