-- Each hit with the first hit that it is connected to.
WITH RECURSIVE hits AS (
    SELECT flight_date, airport_code, weather_cancelled, row_number() OVER (ORDER BY flight_date, airport_code) AS id
    FROM v_hits
), one_way AS (
    SELECT a.id AS a, b.id AS b
    FROM hits a JOIN hits b ON a.airport_code = b.airport_code AND a.flight_date + 1 = b.flight_date
    UNION
    SELECT a.id, b.id
    FROM flights f
    JOIN hits a ON a.flight_date = f.flight_date AND a.airport_code = f.origin_airport
    JOIN hits b ON b.flight_date = f.flight_date AND b.airport_code = f.dest_airport
    WHERE cancelled AND cancellation_code = 'B'
), links AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), connected (id, other) AS (
    SELECT id, id FROM hits
    UNION
    SELECT id, b FROM connected JOIN links ON other = a
)
SELECT h.flight_date, h.airport_code, h.weather_cancelled, s.flight_date AS storm_date, s.airport_code AS storm_airport
FROM hits h
JOIN (SELECT id, min(other) AS storm FROM connected GROUP BY id) USING (id)
JOIN hits s ON s.id = storm
