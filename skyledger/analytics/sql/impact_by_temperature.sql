SELECT
    temp_range,
    count(*) AS total_flights,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancel_rate
FROM v_departure_weather
WHERE temp_range IS NOT NULL
GROUP BY ALL
