SELECT
    strftime(flight_date, '%Y-%m') AS flight_month,
    count(*) AS total_flights,
    count(DISTINCT flight_date) AS flight_days,
    min(flight_date) AS first_date,
    max(flight_date) AS last_date,
    count(dep_hour) AS with_dep_hour,
    count(DISTINCT dep_clock) AS distinct_scheduled_deps
FROM v_flights
GROUP BY flight_month
