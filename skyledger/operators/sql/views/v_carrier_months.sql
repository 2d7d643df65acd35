-- Each carrier by month of the year.
SELECT
    carrier_code,
    month(flight_date)::INTEGER AS month,
    monthname(flight_date) AS month_name,
    count(*) AS total_flights,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancel_rate
FROM flights
GROUP BY ALL
