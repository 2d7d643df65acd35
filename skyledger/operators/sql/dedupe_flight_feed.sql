SELECT file_name, row_num, flight_date, carrier_code, flight_number, origin_airport, scheduled_dep,
    if(flight_key IS NULL, 1, count(*) OVER (PARTITION BY flight_key)) AS copies
FROM v_deliveries
QUALIFY flight_key IS NULL OR row_number() OVER (PARTITION BY flight_key ORDER BY file_name, row_num) = 1
