SELECT
    CASE WHEN c.carrier_code IS NULL THEN if(c.origin_airport IS NULL, 'all', 'origin')
        ELSE if(c.origin_airport IS NULL, 'carrier', 'carrier_origin') END AS scope,
    coalesce(c.carrier_code, '*') AS carrier_code,
    coalesce(c.origin_airport, '*') AS origin_airport,
    delay_type,
    count(*) AS delayed_flights,
    count(minutes) AS flights_affected,
    round(avg(minutes)::DECIMAL(28, 10), 1)::DOUBLE AS avg_minutes
FROM v_cause_minutes c
GROUP BY delay_type, CUBE (c.carrier_code, c.origin_airport)
