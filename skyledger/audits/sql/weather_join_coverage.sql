WITH outcomes AS (
    SELECT origin_airport, CASE
        WHEN origin_airport NOT IN (SELECT airport_code FROM weather_observations) THEN 'no_station'
        WHEN dep_hour IS NULL THEN 'no_dep_hour'
        WHEN flight_id NOT IN (SELECT flight_id FROM v_departure_weather) THEN 'no_reading'
        ELSE 'matched'
    END AS outcome
    FROM v_flights
)
SELECT
    origin_airport,
    count(*) AS total_flights,
    count(*) FILTER (outcome = 'no_station') AS no_station,
    count(*) FILTER (outcome = 'no_dep_hour') AS no_dep_hour,
    count(*) FILTER (outcome = 'no_reading') AS no_reading,
    count(*) FILTER (outcome = 'matched') AS matched,
    round((100 * count(*) FILTER (outcome = 'matched') / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS coverage_pct
FROM outcomes
GROUP BY ALL
