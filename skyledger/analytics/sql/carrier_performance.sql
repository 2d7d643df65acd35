SELECT * FROM v_carrier_scores
