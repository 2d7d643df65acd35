SELECT * FROM v_checks WHERE check_id IN (4, 5)
