SELECT flight_id, scheduled_dep, dep_hour FROM v_flights
