SELECT *
FROM v_mapped_readings SEMI JOIN airports USING (airport_code)
WHERE observation_date IN (SELECT date_id FROM v_calendar)
