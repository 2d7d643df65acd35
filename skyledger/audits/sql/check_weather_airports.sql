SELECT * FROM v_checks WHERE check_id = 9
