WITH poor AS (
    SELECT *, observation_hour - INTERVAL 1 HOUR IS DISTINCT FROM lag(observation_hour) OVER airport AS starts
    FROM v_hourly
    WHERE visibility < 3
    WINDOW airport AS (PARTITION BY airport_code ORDER BY observation_hour)
), spells AS (
    SELECT *, max(observation_hour) FILTER (starts) OVER airport AS episode_start
    FROM poor
    WINDOW airport AS (PARTITION BY airport_code ORDER BY observation_hour)
)
SELECT
    airport_code,
    episode_start,
    count(DISTINCT observation_hour) AS bad_hours,
    min(visibility) AS min_visibility,
    count(flight_id) AS total_flights,
    count(*) FILTER (cancelled AND cancellation_code = 'B') AS weather_cancelled,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay
FROM spells s
LEFT JOIN v_flights ON origin_airport = airport_code AND flight_date = observation_date AND dep_hour = s.hour
GROUP BY ALL
