-- Each airport and day with at least five weather cancellations, ranked within the day.
WITH days AS (
    SELECT
        flight_date,
        origin_airport AS airport_code,
        count(*) AS total_flights,
        count(*) FILTER (cancelled) AS cancelled,
        count(*) FILTER (cancelled AND cancellation_code = 'B') AS weather_cancelled,
        round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS cancel_pct,
        round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay
    FROM flights
    GROUP BY flight_date, origin_airport
)
SELECT flight_date,
    row_number() OVER (PARTITION BY flight_date ORDER BY weather_cancelled DESC, airport_code)::INTEGER AS rank_no,
    * EXCLUDE (flight_date)
FROM days
WHERE weather_cancelled >= 5
