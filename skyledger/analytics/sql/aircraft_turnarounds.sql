SELECT
    origin_airport AS airport_code,
    carrier_code,
    count(*) AS turns,
    count(*) FILTER (inbound_delay >= 15) AS late_inbound,
    count(*) FILTER (inbound_delay >= 15 AND dep_delay < 15) AS recovered,
    round(avg(dep_delay - inbound_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay_added
FROM v_rotations
WHERE NOT inbound_diverted AND inbound_airport = origin_airport AND inbound_delay IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY ALL
