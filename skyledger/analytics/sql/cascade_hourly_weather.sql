SELECT observation_date, w.airport_code, strftime(observation_hour, '%Y-%m-%d %H:00:00') AS hour,
    temperature, wind_speed, visibility, precipitation, conditions
FROM v_hourly w JOIN v_hits h ON h.airport_code = w.airport_code AND flight_date = observation_date
WHERE rank_no <= 15
