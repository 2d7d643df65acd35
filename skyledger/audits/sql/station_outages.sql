WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT airport_code) FROM weather_observations)) AS airport_code, slot
    FROM (
        SELECT day + to_hours(unnest(range(24))) AS slot
        FROM (SELECT DISTINCT observation_time::DATE AS day FROM weather_observations)
    )
), silent AS (
    SELECT *, slot - to_hours(row_number() OVER (PARTITION BY airport_code ORDER BY slot)) AS run
    FROM (FROM expected EXCEPT SELECT airport_code, date_trunc('hour', observation_time) FROM weather_observations)
)
SELECT airport_code, min(slot) AS outage_start, max(slot) + INTERVAL 1 HOUR AS outage_end, count(*) AS silent_hours
FROM silent
GROUP BY airport_code, run
