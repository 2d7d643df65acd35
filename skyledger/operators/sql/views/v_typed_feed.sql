-- Every raw flight row in the warehouse's columns.
SELECT
    file_name,
    row_num,
    CASE WHEN regexp_full_match(s.flightdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND s.flightdate >= '0001'
        THEN try_cast(s.flightdate AS DATE) END AS flight_date,
    s.reporting_airline AS carrier_code,
    s.tail_number,
    try_cast(trunc(n.flight_number_reporting_airline) AS INTEGER) AS flight_number,
    s.origin AS origin_airport, s.origincityname AS origin_city, s.originstate AS origin_state,
    s.dest AS dest_airport, s.destcityname AS dest_city, s.deststate AS dest_state,
    CASE WHEN trunc(n.crsdeptime) BETWEEN 0 AND 9999 THEN printf('%04d', trunc(n.crsdeptime)::INTEGER)
        ELSE s.crsdeptime END AS scheduled_dep,
    CASE WHEN trunc(n.deptime) BETWEEN 0 AND 9999 THEN printf('%04d', trunc(n.deptime)::INTEGER)
        ELSE s.deptime END AS actual_dep,
    n.depdelay AS dep_delay,
    n.depdelayminutes AS dep_delay_minutes,
    coalesce(abs(n.depdel15) >= 1, false) AS dep_delay_15,
    CASE WHEN trunc(n.crsarrtime) BETWEEN 0 AND 9999 THEN printf('%04d', trunc(n.crsarrtime)::INTEGER)
        ELSE s.crsarrtime END AS scheduled_arr,
    CASE WHEN trunc(n.arrtime) BETWEEN 0 AND 9999 THEN printf('%04d', trunc(n.arrtime)::INTEGER)
        ELSE s.arrtime END AS actual_arr,
    n.arrdelay AS arr_delay,
    n.arrdelayminutes AS arr_delay_minutes,
    coalesce(abs(n.arrdel15) >= 1, false) AS arr_delay_15,
    coalesce(abs(n.cancelled) >= 1, false) AS cancelled,
    s.cancellationcode AS cancellation_code,
    coalesce(abs(n.diverted) >= 1, false) AS diverted,
    n.distance, n.airtime AS air_time, n.crselapsedtime AS scheduled_elapsed, n.actualelapsedtime AS actual_elapsed,
    n.carrierdelay AS carrier_delay, n.weatherdelay AS weather_delay, n.nasdelay AS nas_delay,
    n.securitydelay AS security_delay, n.lateaircraftdelay AS late_aircraft_delay,
    CASE WHEN trunc(n.crsdeptime) BETWEEN 0 AND 2359 THEN trunc(n.crsdeptime)::INTEGER // 100
        WHEN trunc(n.crsdeptime) = 2400 THEN 23 END AS dep_hour
FROM v_feed_strings s JOIN v_feed_numbers n USING (file_name, row_num)
