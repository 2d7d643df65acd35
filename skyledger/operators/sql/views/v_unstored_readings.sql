-- The first mapped reading of each airport and time that is not stored.
SELECT *
FROM v_mapped_readings ANTI JOIN weather_observations USING (airport_code, observation_time)
QUALIFY row_number() OVER (PARTITION BY airport_code, observation_time ORDER BY reading_num) = 1
