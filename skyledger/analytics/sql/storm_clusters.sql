SELECT
    *,
    count(*) OVER storm AS storm_hits,
    count(DISTINCT flight_date) OVER storm AS storm_days,
    sum(weather_cancelled) OVER storm::BIGINT AS storm_cancellations
FROM v_storm_hits
WINDOW storm AS (PARTITION BY storm_date, storm_airport)
