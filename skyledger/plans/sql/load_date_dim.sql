SELECT * FROM v_calendar
