SELECT * FROM v_local_hourly
