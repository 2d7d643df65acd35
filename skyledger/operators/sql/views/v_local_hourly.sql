-- The stored readings by airport and hour of its wall clock.
WITH local AS (
    SELECT w.*, z.name IS NOT NULL AS shifted,
        timezone(coalesce(z.name, 'UTC'), timezone('UTC', observation_time)) AS wall_clock
    FROM weather_observations w
    LEFT JOIN airports a USING (airport_code)
    LEFT JOIN pg_timezone_names() z ON z.name = a.timezone
)
SELECT
    airport_code,
    wall_clock::DATE AS local_date,
    hour(wall_clock)::INTEGER AS local_hour,
    shifted,
    count(*) AS readings,
    round(avg(avg_temperature)::DECIMAL(28, 10), 1)::DOUBLE AS temperature,
    round(avg(avg_wind_speed)::DECIMAL(28, 10), 1)::DOUBLE AS wind_speed,
    round(avg(avg_visibility)::DECIMAL(28, 10), 1)::DOUBLE AS visibility,
    max(precipitation) AS precipitation
FROM local
GROUP BY ALL
