SELECT * FROM v_hourly
