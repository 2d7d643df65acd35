-- The ten quality checks.
WITH observations (check_id, check_name, observed) AS (VALUES
    (1, 'airports_loaded', (SELECT count(*) FROM airports)),
    (2, 'carriers_loaded', (SELECT count(*) FROM carriers)),
    (3, 'flights_loaded', (SELECT count(*) FROM flights)),
    (4, 'no_unknown_origins', (SELECT count(*) FROM flights ANTI JOIN airports ON origin_airport = airport_code)),
    (5, 'no_unknown_destinations', (SELECT count(*) FROM flights ANTI JOIN airports ON dest_airport = airport_code)),
    (6, 'delays_in_range', (SELECT count(*) FROM flights WHERE arr_delay NOT BETWEEN -150 AND 5000)),
    (7, 'reject_rate_low', (
        SELECT 100 * rows_rejected / nullif(rows_loaded + rows_rejected, 0)
        FROM load_runs
        WHERE source = 'flights' AND completed_at IS NOT NULL
        ORDER BY completed_at DESC, file_name DESC
        LIMIT 1
    )),
    (8, 'weather_loaded', (SELECT count(*) FROM weather_observations)),
    (9, 'weather_covers_airports', (SELECT count(*) FROM airports SEMI JOIN weather_observations USING (airport_code))),
    (10, 'weather_covers_flight_dates', (
        SELECT count(*)
        FROM (SELECT observation_date FROM weather_observations INTERSECT SELECT flight_date FROM flights)
    ))
)
SELECT check_id, check_name, observed::DOUBLE AS observed,
    CASE WHEN check_id = 7 THEN observed < 5
        WHEN check_id IN (4, 5, 6) THEN observed = 0 ELSE observed > 0 END AS passed
FROM observations
