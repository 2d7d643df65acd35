-- Stored flights with their scheduled departure as an integer, in four digits and as an hour.
WITH parsed AS (
    SELECT *, trunc(nullif(nullif(try_cast(regexp_extract(
        scheduled_dep,
        '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
    ) AS DOUBLE), 'inf'), '-inf')) AS hhmm
    FROM flights
)
SELECT
    *,
    CASE WHEN trunc(hhmm) BETWEEN 0 AND 9999 THEN printf('%04d', trunc(hhmm)::INTEGER)
        ELSE scheduled_dep END AS dep_clock,
    CASE WHEN hhmm BETWEEN 0 AND 2359 THEN hhmm::INTEGER // 100
        WHEN hhmm = 2400 THEN 23 END AS dep_hour,
    (flight_date, carrier_code, flight_number, origin_airport, dep_clock) AS flight_key
FROM parsed
