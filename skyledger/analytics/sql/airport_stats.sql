SELECT * FROM v_airport_stats
