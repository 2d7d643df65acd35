SELECT * FROM weather_feed WHERE reading_num IN (SELECT min(reading_num) FROM weather_feed GROUP BY station, valid)
