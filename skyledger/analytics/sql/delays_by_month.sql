SELECT * FROM v_month_delays
