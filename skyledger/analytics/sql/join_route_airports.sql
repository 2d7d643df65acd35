SELECT flight_id, flight_date, carrier_code,
    origin_airport, o.airport_name AS origin_name, o.city AS origin_city,
    dest_airport, d.airport_name AS dest_name, d.city AS dest_city
FROM flights JOIN airports o ON o.airport_code = origin_airport JOIN airports d ON d.airport_code = dest_airport
