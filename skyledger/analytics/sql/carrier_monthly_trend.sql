SELECT * FROM v_carrier_months
