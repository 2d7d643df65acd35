SELECT * FROM v_airport_carriers
