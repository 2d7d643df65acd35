-- The traffic of every airport that a flight touches.
WITH touches AS (
    SELECT origin_airport AS airport_code, * FROM flights
    UNION ALL
    SELECT dest_airport, * FROM flights WHERE dest_airport <> origin_airport
)
SELECT
    airport_code,
    count(*) FILTER (origin_airport = airport_code) AS departures,
    count(*) FILTER (dest_airport = airport_code) AS arrivals,
    round(avg(if(origin_airport = airport_code, dep_delay, NULL))::DECIMAL(28, 10), 1)::DOUBLE AS avg_dep_delay,
    round(avg(if(dest_airport = airport_code, arr_delay, NULL))::DECIMAL(28, 10), 1)::DOUBLE AS avg_arr_delay,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancel_rate
FROM touches
GROUP BY airport_code
