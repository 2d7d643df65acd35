SELECT min(flight_date)::VARCHAR AS min_date, max(flight_date)::VARCHAR AS max_date FROM flights
