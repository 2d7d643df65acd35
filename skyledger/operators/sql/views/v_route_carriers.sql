-- Every known carrier on every route.
SELECT origin_airport AS origin, dest_airport AS destination, carrier_code, carrier_name, count(*) AS flights,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay
FROM flights JOIN carriers USING (carrier_code)
GROUP BY ALL
