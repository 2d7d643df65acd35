-- Each carrier's mean minutes per cause over its late arrivals.
SELECT
    carrier_code,
    round(avg(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay$'))::DECIMAL(28, 10), 1)::DOUBLE
        AS "avg_\0"
FROM flights
WHERE arr_delay_15
GROUP BY carrier_code
