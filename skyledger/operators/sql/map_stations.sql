SELECT reading_num, airport_code, station, observation_time, tmpf, dwpf, relh, sknt, vsby, p01i
FROM v_mapped_readings JOIN weather_feed USING (reading_num) SEMI JOIN airports USING (airport_code)
