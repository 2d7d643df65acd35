SELECT * FROM v_weekday_delays
