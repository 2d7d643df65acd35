-- The five causes over all late arrivals, also when there are none.
SELECT
    delay_type,
    if(count(carrier_code) > 0, count(minutes), NULL) AS flights_affected,
    round(avg(minutes)::DECIMAL(28, 10), 1)::DOUBLE AS avg_minutes
FROM (SELECT unnest(['Carrier', 'Weather', 'NAS', 'Security', 'Late Aircraft']) AS delay_type)
LEFT JOIN v_cause_minutes USING (delay_type)
GROUP BY ALL
