SELECT * FROM v_weather_totals
