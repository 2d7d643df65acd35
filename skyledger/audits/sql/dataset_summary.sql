SELECT * FROM v_flight_totals POSITIONAL JOIN v_weather_totals
