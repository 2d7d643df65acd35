-- All flights by month of the year.
SELECT
    month(flight_date)::INTEGER AS month,
    monthname(flight_date) AS month_name,
    count(*) AS total_flights,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    round((100 * count(*) FILTER (arr_delay_15) / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS delayed_pct
FROM flights
GROUP BY ALL
