SELECT
    file_name, row_num, flight_date AS flightdate, reporting_airline, s.tail_number,
    flight_number AS flight_number_reporting_airline,
    origin, origincityname, originstate, dest, destcityname, deststate,
    crsdeptime, deptime, dep_delay AS depdelay, dep_delay_minutes AS depdelayminutes, dep_delay_15 AS depdel15,
    crsarrtime, arrtime, arr_delay AS arrdelay, arr_delay_minutes AS arrdelayminutes, arr_delay_15 AS arrdel15,
    t.cancelled, cancellationcode, t.diverted, t.distance, air_time AS airtime,
    scheduled_elapsed AS crselapsedtime, actual_elapsed AS actualelapsedtime,
    carrier_delay AS carrierdelay, weather_delay AS weatherdelay, nas_delay AS nasdelay,
    security_delay AS securitydelay, late_aircraft_delay AS lateaircraftdelay,
    try_cast(trunc(dot_id) AS INTEGER) AS dot_id_reporting_airline
FROM v_typed_feed t
JOIN v_feed_strings s USING (file_name, row_num)
JOIN (SELECT file_name, row_num, dot_id_reporting_airline AS dot_id FROM v_feed_numbers) USING (file_name, row_num)
