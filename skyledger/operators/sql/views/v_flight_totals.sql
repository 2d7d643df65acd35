-- All stored flights in one row.
SELECT
    count(*) AS total_flights,
    count(DISTINCT carrier_code) AS carriers,
    count(DISTINCT origin_airport) AS origins,
    count(DISTINCT dest_airport) AS dests,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    sum(cancelled::INTEGER)::BIGINT AS cancellations
FROM flights
