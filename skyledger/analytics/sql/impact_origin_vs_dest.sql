SELECT
    if(origin_visibility < 3,
        if(dest_visibility < 3, 'Bad at BOTH', 'Bad at ORIGIN only'),
        if(dest_visibility < 3, 'Bad at DESTINATION only', 'Good at BOTH')) AS situation,
    count(*) AS total_flights,
    count(*) FILTER (cancelled) AS cancelled,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay
FROM v_weather_at_both_ends JOIN flights USING (flight_id)
WHERE has_dest_weather
GROUP BY situation
