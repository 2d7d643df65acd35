WITH hours AS (
    SELECT
        airport_code,
        observation_date,
        hour(observation_time)::INTEGER AS hour,
        if(count(observation_id) > 0, 'updated', 'inserted') AS change_type,
        count(*) AS readings,
        count(*) FILTER (observation_id IS NULL) AS new_readings,
        round(avg(avg_temperature)::DECIMAL(28, 10), 1)::DOUBLE AS temperature,
        round(avg(avg_wind_speed)::DECIMAL(28, 10), 1)::DOUBLE AS wind_speed,
        round(avg(avg_visibility)::DECIMAL(28, 10), 1)::DOUBLE AS visibility,
        max(precipitation) AS precipitation
    FROM (FROM weather_observations UNION ALL BY NAME FROM v_added_readings)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN precipitation > 0 AND temperature < 32 THEN 'Snow'
        WHEN precipitation > 0.1 THEN 'Rain'
        WHEN precipitation > 0 THEN 'Light Rain'
        WHEN visibility < 3 AND visibility <> 0 THEN 'Fog/Low Visibility'
        WHEN temperature < 32 THEN 'Cold/Clear'
        ELSE 'Clear'
    END AS conditions
FROM hours
WHERE new_readings > 0
