-- The readings that a weather load adds.
SELECT * EXCLUDE (reading_num)
FROM v_unstored_readings SEMI JOIN airports USING (airport_code)
WHERE observation_date IN (SELECT date_id FROM v_calendar)
