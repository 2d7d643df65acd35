SELECT * FROM v_hits WHERE rank_no <= 15
