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
    if(avg_visibility = 0 AND conditions LIKE '%Clear', 'Fog/Low Visibility', conditions) AS conditions_trusting_zero
FROM weather_observations
