SELECT
    d.carrier_code,
    d.flight_date,
    count(*) FILTER (f.flight_date = d.flight_date) AS total_flights,
    round(avg(if(f.flight_date = d.flight_date, arr_delay, NULL))::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    count(*) AS flights_7d,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay_7d,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancel_rate_7d,
    round((100 * count(*) FILTER (NOT cancelled AND arr_delay <= 0) / count(*))::DECIMAL(28, 10), 1)::DOUBLE
        AS on_time_pct_7d
FROM (SELECT DISTINCT carrier_code, flight_date FROM flights) d
JOIN flights f ON f.carrier_code = d.carrier_code AND f.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY d.carrier_code, d.flight_date
