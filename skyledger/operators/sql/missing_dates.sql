SELECT date_id FROM v_calendar WHERE added
