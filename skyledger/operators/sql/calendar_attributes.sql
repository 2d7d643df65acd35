SELECT * EXCLUDE (added) FROM v_calendar WHERE NOT added
