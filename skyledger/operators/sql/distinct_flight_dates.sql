SELECT DISTINCT flight_date AS date_id FROM v_deliveries WHERE flight_date IS NOT NULL
