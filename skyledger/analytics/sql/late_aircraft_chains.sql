WITH RECURSIVE legs AS (
    SELECT *, (late_aircraft_delay > 0 AND inbound_delay > 0 AND inbound_airport = origin_airport) IS TRUE AS inherits
    FROM v_rotations
), chains AS (
    SELECT flight_id, flight_id AS root_flight_id, origin_airport AS root_airport, 0 AS chain_depth,
        late_aircraft_delay, (weather_delay > 0) IS TRUE AS weather_rooted
    FROM legs
    WHERE NOT inherits
    UNION ALL
    SELECT l.flight_id, root_flight_id, root_airport, chain_depth + 1, l.late_aircraft_delay, weather_rooted
    FROM chains c JOIN legs l ON l.inbound_id = c.flight_id AND l.inherits
)
SELECT * FROM chains WHERE chain_depth > 0
