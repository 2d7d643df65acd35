WITH days AS (
    SELECT
        flight_date::VARCHAR AS flight_date,
        count(*) FILTER (cancelled AND cancellation_code = 'B') AS weather_cancellations,
        count(*) AS total_flights,
        round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay
    FROM flights
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY weather_cancellations DESC, flight_date)::INTEGER AS rank_no, *
FROM days
WHERE weather_cancellations > 0
QUALIFY rank_no <= 15
