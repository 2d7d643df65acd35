-- All stored readings in one row.
SELECT
    count(*) AS total_obs,
    count(DISTINCT airport_code) AS weather_airports,
    round(avg(avg_temperature)::DECIMAL(28, 10), 1)::DOUBLE AS avg_temp,
    sum(if(precipitation > 0, 1, 0))::BIGINT AS precip_days,
    sum(if(snow_depth > 0, 1, 0))::BIGINT AS snow_days
FROM weather_observations
