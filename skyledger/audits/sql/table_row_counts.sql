SELECT * FROM v_row_counts
