SELECT * EXCLUDE (has_dest_weather) FROM v_weather_at_both_ends WHERE has_dest_weather
