SELECT row_number() OVER (ORDER BY arr_delay DESC, flight_id)::INTEGER AS page_position,
    flight_id, flight_date, carrier_code, origin_airport, dest_airport, arr_delay
FROM flights
WHERE arr_delay < 120 OR (arr_delay = 120 AND flight_id > 1000)
QUALIFY page_position <= 100
