-- The size of each table of the star schema, the two derived ones as they would be built.
SELECT * FROM (VALUES
    ('flights', (SELECT count(*) FROM flights)),
    ('carriers', (SELECT count(*) FROM carriers)),
    ('airports', (SELECT count(*) FROM airports)),
    ('date_dim', (SELECT count(DISTINCT flight_date) FROM flights)),
    ('weather_observations', (SELECT count(*) FROM weather_observations)),
    ('weather_hourly', (SELECT count(*) FROM v_hourly))
) counts (table_name, cnt)
