SELECT file_name, row_num, accepted, rejection_reason FROM v_screened
