SELECT * FROM v_added_rejects
