-- The typed rows of flight files. flight_key is null if any part of the key is.
SELECT
    *,
    CASE WHEN flight_date IS NOT NULL AND carrier_code IS NOT NULL AND flight_number IS NOT NULL
            AND origin_airport IS NOT NULL AND scheduled_dep IS NOT NULL
        THEN (flight_date, carrier_code, flight_number, origin_airport, scheduled_dep) END AS flight_key
FROM v_typed_feed
WHERE file_name IN (SELECT file_name FROM v_flight_files)
