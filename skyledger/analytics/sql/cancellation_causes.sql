SELECT
    carrier_code,
    strftime(flight_date, '%Y-%m') AS flight_month,
    count(*) AS total_flights,
    count(*) FILTER (cancelled) AS cancelled,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancel_rate,
    count(*) FILTER (cancelled AND cancellation_code = 'A') AS by_carrier,
    count(*) FILTER (cancelled AND cancellation_code = 'B') AS by_weather,
    count(*) FILTER (cancelled AND cancellation_code = 'C') AS by_nas,
    count(*) FILTER (cancelled AND cancellation_code = 'D') AS by_security,
    count(*) FILTER (cancelled) - by_carrier - by_weather - by_nas - by_security AS by_other,
    round((100 * by_weather / nullif(count(*) FILTER (cancelled), 0))::DECIMAL(28, 10), 1)::DOUBLE AS weather_share_pct
FROM flights
GROUP BY carrier_code, flight_month
