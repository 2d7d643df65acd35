WITH labelled AS (
    SELECT origin_airport AS airport_code, cancelled, arr_delay,
        unnest(['by_condition', 'by_temperature', 'by_visibility', 'by_wind']) AS section,
        unnest([if(conditions ILIKE '%rain%', conditions, NULL), temp_range, visibility_range, wind_range]) AS label
    FROM v_departure_weather
)
SELECT
    airport_code,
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
GROUP BY airport_code, section, label
