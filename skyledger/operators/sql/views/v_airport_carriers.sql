-- The five largest known carriers at every origin.
SELECT airport_code,
    row_number() OVER (PARTITION BY airport_code ORDER BY flights DESC, carrier_code)::INTEGER AS rank_no,
    carrier_code, carrier_name, flights
FROM (SELECT origin_airport AS airport_code, carrier_code, count(*) AS flights FROM flights GROUP BY ALL)
JOIN carriers USING (carrier_code)
QUALIFY rank_no <= 5
