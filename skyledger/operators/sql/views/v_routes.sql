-- Every directed route.
SELECT
    origin_airport AS origin,
    dest_airport AS destination,
    count(*) AS total_flights,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancel_rate,
    min(flight_date) AS first_date
FROM flights
GROUP BY ALL
