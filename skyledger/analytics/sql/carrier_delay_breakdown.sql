SELECT carrier_code, carrier_name, c.* EXCLUDE (carrier_code) FROM v_carrier_causes c JOIN carriers USING (carrier_code)
