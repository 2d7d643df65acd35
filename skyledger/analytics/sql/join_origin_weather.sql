SELECT * EXCLUDE (has_dest_weather, dest_temperature, dest_wind_speed, dest_visibility, dest_precipitation)
FROM v_weather_at_both_ends
