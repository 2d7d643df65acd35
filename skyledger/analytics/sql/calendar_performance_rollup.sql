WITH dated AS (
    SELECT f.*, year::VARCHAR AS y, season AS s, if(is_weekend, 'weekend', 'weekday') AS d
    FROM flights f JOIN v_calendar ON date_id = flight_date
)
SELECT
    coalesce(y, '*') AS year,
    coalesce(s, '*') AS season,
    coalesce(d, '*') AS day_type,
    count(*) AS total_flights,
    round(avg(arr_delay)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delay,
    round((100 * count(*) FILTER (cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancel_rate,
    round((100 * count(*) FILTER (arr_delay_15) / count(*))::DECIMAL(28, 10), 1)::DOUBLE AS delayed_pct,
    round((100 * count(*) FILTER (NOT cancelled AND arr_delay <= 0) / count(*))::DECIMAL(28, 10), 1)::DOUBLE
        AS on_time_pct
FROM dated
GROUP BY ROLLUP (y, s, d)
HAVING count(*) > 0
