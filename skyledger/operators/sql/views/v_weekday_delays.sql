-- All flights by weekday.
SELECT
    (isodow(flight_date) - 1)::INTEGER AS day_of_week,
    dayname(flight_date) AS day_name,
    count(*) AS total_flights,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    round((100 * count(*) FILTER (arr_delay_15) / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS delayed_pct
FROM flights
GROUP BY ALL
