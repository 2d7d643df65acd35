WITH outcomes AS (
    SELECT station, CASE
        WHEN m.airport_code IS NULL THEN 'unmapped_station'
        WHEN m.airport_code NOT IN (SELECT airport_code FROM airports) THEN 'unknown_airport'
        WHEN observation_time IS NULL THEN 'bad_time'
        WHEN observation_time::DATE NOT IN (SELECT date_id FROM v_calendar) THEN 'no_flight_date'
        WHEN EXISTS (
            FROM weather_observations w
            WHERE w.airport_code = m.airport_code AND w.observation_time = r.observation_time
        ) THEN 'already_stored'
        WHEN reading_num > min(reading_num) OVER (PARTITION BY station, observation_time) THEN 'repeated'
        ELSE 'loaded'
    END AS outcome
    FROM v_readings r LEFT JOIN station_map m ON station = station_id
)
SELECT station, outcome, count(*) AS readings FROM outcomes GROUP BY ALL
