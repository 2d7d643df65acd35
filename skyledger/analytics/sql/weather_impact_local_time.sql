WITH labelled AS (
    SELECT
        cancelled,
        arr_delay,
        unnest(['by_condition', 'by_temperature', 'by_visibility', 'by_wind']) AS section,
        unnest([
            CASE
                WHEN precipitation > 0 AND temperature < 32 THEN 'Snow'
                WHEN precipitation > 0.1 THEN 'Rain'
                WHEN precipitation > 0 THEN 'Light Rain'
                WHEN visibility < 3 AND visibility <> 0 THEN 'Fog/Low Visibility'
                WHEN temperature < 32 THEN 'Cold/Clear'
                ELSE 'Clear'
            END,
            (SELECT band FROM v_bands
                WHERE measure = 'temperature' AND temperature >= low AND temperature < high),
            (SELECT band FROM v_bands
                WHERE measure = 'visibility' AND visibility >= low AND visibility < high),
            (SELECT band FROM v_bands
                WHERE measure = 'wind' AND wind_speed >= low AND wind_speed < high)
        ]) AS label
    FROM v_flights
    JOIN v_local_hourly ON airport_code = origin_airport AND local_date = flight_date AND local_hour = dep_hour
)
SELECT
    section,
    label,
    count(*) AS total_flights,
    if(section = 'by_condition', count(*) FILTER (cancelled), NULL) AS cancelled,
    CASE WHEN section = 'by_condition'
        THEN round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 1)::DOUBLE END AS cancel_pct,
    CASE WHEN section <> 'by_condition'
        THEN round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE END AS cancel_rate,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay
FROM labelled
WHERE label IS NOT NULL
GROUP BY section, label
