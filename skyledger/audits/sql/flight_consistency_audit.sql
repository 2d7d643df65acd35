WITH tested AS (
    SELECT
        flight_id, flight_date, carrier_code,
        dep_delay_15 <> (dep_delay >= 15) AS dep_flag,
        arr_delay_15 <> (arr_delay >= 15) AS arr_flag,
        dep_delay_minutes <> if(dep_delay < 0, 0, dep_delay) AS dep_floor,
        arr_delay_minutes <> if(arr_delay < 0, 0, arr_delay) AS arr_floor,
        arr_delay_15 AND abs(
            list_sum([0, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) - arr_delay
        ) > 0.5 AS cause_sum,
        (cancelled AND (cancellation_code IN ('A', 'B', 'C', 'D')) IS NOT TRUE)
            OR (NOT cancelled AND cancellation_code <> '') AS cancel_code,
        NOT (cancelled OR diverted) AND arr_delay IS NULL AS missing_arrival
    FROM flights
)
SELECT flight_id, rule_name, flight_date, carrier_code
FROM tested UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (flight_id, flight_date, carrier_code))))
WHERE broken
