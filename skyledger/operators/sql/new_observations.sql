SELECT * FROM v_unstored_readings SEMI JOIN airports USING (airport_code)
