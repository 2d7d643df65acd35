WITH corrections AS (
    FROM v_deliveries QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY file_name DESC, row_num DESC) = 1
)
SELECT
    flight_id,
    f.dep_delay AS old_dep_delay, c.dep_delay AS new_dep_delay,
    f.arr_delay AS old_arr_delay, c.arr_delay AS new_arr_delay,
    f.cancelled AS old_cancelled, c.cancelled AS new_cancelled,
    f.diverted AS old_diverted, c.diverted AS new_diverted
FROM v_flights f JOIN corrections c USING (flight_key)
WHERE f.dep_delay IS DISTINCT FROM c.dep_delay OR f.arr_delay IS DISTINCT FROM c.arr_delay
    OR f.cancelled <> c.cancelled OR f.diverted <> c.diverted
