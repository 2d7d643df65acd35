SELECT reading_num, station, split_part(valid, ' ', 1) AS observation_date, * EXCLUDE (reading_num, station, valid)
FROM v_readings
WHERE valid <> ''
