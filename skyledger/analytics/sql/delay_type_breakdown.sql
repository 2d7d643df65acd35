SELECT * FROM v_cause_totals
