SELECT * FROM v_checks
