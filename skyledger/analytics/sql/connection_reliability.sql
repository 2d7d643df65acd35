WITH legs AS MATERIALIZED (
    SELECT f.*, epoch(departure_utc) / 60 AS leaves FROM flights f JOIN v_departures USING (flight_id)
), pairs AS (
    SELECT a.dest_airport AS airport_code, a.carrier_code,
        CASE WHEN a.cancelled OR b.cancelled OR a.diverted THEN 'broken'
            WHEN a.arr_delay IS NULL OR b.dep_delay IS NULL THEN 'undecided'
            WHEN round(b.leaves - a.leaves - a.scheduled_elapsed + b.dep_delay - a.arr_delay, 6) < 30 THEN 'missed'
            ELSE 'made' END AS outcome
    FROM legs a JOIN legs b ON b.origin_airport = a.dest_airport AND b.carrier_code = a.carrier_code
    WHERE a.flight_id <> b.flight_id AND b.dest_airport <> a.origin_airport
        AND b.leaves - a.leaves - a.scheduled_elapsed BETWEEN 30 AND 180
)
SELECT airport_code, carrier_code, count(*) AS connections,
    count(*) FILTER (outcome = 'broken') AS broken, count(*) FILTER (outcome = 'undecided') AS undecided,
    count(*) FILTER (outcome = 'missed') AS missed, count(*) FILTER (outcome = 'made') AS made,
    100 * made / connections AS made_pct
FROM pairs
GROUP BY airport_code, carrier_code
