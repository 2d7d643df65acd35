SELECT
    origin_airport,
    dep_hour,
    count(*) AS departures,
    round((100 * count(*) / sum(count(*)) OVER (PARTITION BY origin_airport))::DECIMAL(28, 10), 1)::DOUBLE AS share_pct,
    round(avg(dep_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_dep_delay,
    round((100 * count(*) FILTER (dep_delay_15) / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS dep_delayed_pct,
    row_number() OVER (PARTITION BY origin_airport ORDER BY count(*) DESC, dep_hour) = 1 AS is_peak
FROM v_flights
WHERE dep_hour IS NOT NULL
GROUP BY origin_airport, dep_hour
