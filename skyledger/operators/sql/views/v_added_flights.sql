-- The flights that a load of the pending files adds.
SELECT d.* EXCLUDE (flight_key)
FROM v_deliveries d JOIN v_screened USING (file_name, row_num) ANTI JOIN v_flights USING (flight_key)
WHERE pending AND accepted
QUALIFY flight_key IS NULL OR row_number() OVER (PARTITION BY flight_key ORDER BY file_name, row_num) = 1
