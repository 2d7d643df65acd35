-- Every known airport with its number of departures.
SELECT airport_code, airport_name, city, state, count(flight_id) AS flight_count
FROM airports LEFT JOIN flights ON origin_airport = airport_code
GROUP BY ALL
