-- Each flight's scheduled departure in UTC.
WITH scheduled AS (
    SELECT flight_id, origin_airport, z.name AS zone,
        CASE WHEN hhmm BETWEEN 0 AND 2400 AND hhmm % 100 < 60
            THEN flight_date + to_minutes(hhmm::INTEGER // 100 * 60 + hhmm::INTEGER % 100) END AS wall_clock
    FROM v_flights
    LEFT JOIN airports a ON a.airport_code = origin_airport
    LEFT JOIN pg_timezone_names() z ON z.name = a.timezone
), candidates AS (
    -- The same wall clock a day earlier gives the offset from before any change of the clocks.
    SELECT *, timezone(zone, wall_clock) AS as_it_stands,
        timezone(zone, wall_clock - INTERVAL 24 HOURS) + INTERVAL 24 HOURS AS by_former_offset
    FROM scheduled
)
SELECT flight_id, origin_airport,
    timezone('UTC', if(timezone(zone, by_former_offset) = wall_clock, by_former_offset, as_it_stands)) AS departure_utc
FROM candidates
