SELECT * FROM v_weather_at_both_ends
