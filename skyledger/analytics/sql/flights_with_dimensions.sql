SELECT flight_id, flight_date, carrier_code, carrier_name,
    origin_airport, o.airport_name AS origin_name, o.city AS origin_city,
    dest_airport, d.airport_name AS dest_name, d.city AS dest_city,
    quarter, month_name, day_name, is_weekend, season, arr_delay, cancelled
FROM flights
JOIN carriers USING (carrier_code)
JOIN airports o ON o.airport_code = origin_airport
JOIN airports d ON d.airport_code = dest_airport
JOIN v_calendar ON date_id = flight_date
