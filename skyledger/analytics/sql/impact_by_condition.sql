SELECT
    conditions,
    count(*) AS total_flights,
    count(*) FILTER (cancelled) AS cancelled,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS cancel_pct,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay
FROM v_departure_weather
GROUP BY conditions
