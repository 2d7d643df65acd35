SELECT * FROM v_flight_totals
