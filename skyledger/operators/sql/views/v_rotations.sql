-- Each aircraft's flown legs of a day in order, with the leg before.
SELECT
    *,
    row_number() OVER day AS leg,
    lag(dest_airport) OVER day AS inbound_airport,
    lag(arr_delay) OVER day AS inbound_delay,
    lag(diverted) OVER day AS inbound_diverted,
    lag(flight_id) OVER day AS inbound_id
FROM v_flights
WHERE NOT cancelled AND tail_number <> '' AND hhmm BETWEEN 0 AND 2400
WINDOW day AS (PARTITION BY tail_number, flight_date ORDER BY hhmm, flight_id)
