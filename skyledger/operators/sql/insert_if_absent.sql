SELECT file_name AS source_file, row_num AS source_row, * EXCLUDE (file_name, row_num, flight_key)
FROM v_deliveries ANTI JOIN v_flights USING (flight_key)
QUALIFY flight_key IS NULL OR row_number() OVER (PARTITION BY flight_key ORDER BY file_name, row_num) = 1
