SELECT * FROM v_checks WHERE check_id IN (1, 2, 3, 8)
