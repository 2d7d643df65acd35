-- Five rows per late arrival, one for each cause; minutes is null unless it is above zero.
SELECT carrier_code, origin_airport, delay_type, if(reported > 0, reported, NULL) AS minutes
FROM (
    SELECT
        carrier_code,
        origin_airport,
        unnest(['Carrier', 'Weather', 'NAS', 'Security', 'Late Aircraft']) AS delay_type,
        unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS reported
    FROM flights
    WHERE arr_delay_15
)
