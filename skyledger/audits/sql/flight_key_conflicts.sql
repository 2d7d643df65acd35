SELECT
    min(flight_id) AS first_flight_id,
    flight_date, carrier_code, flight_number, origin_airport,
    count(*) AS legs,
    count(DISTINCT dep_clock) AS distinct_times,
    count(DISTINCT dest_airport) AS distinct_dests,
    greatest(count(flight_number) - 1, 0) AS lost_legs
FROM v_flights
GROUP BY flight_date, carrier_code, flight_number, origin_airport
HAVING legs >= 2
