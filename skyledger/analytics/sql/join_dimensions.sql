SELECT flight_id, flight_date, carrier_code, carrier_name, d.* EXCLUDE (date_id, added)
FROM flights JOIN carriers USING (carrier_code) JOIN v_calendar d ON date_id = flight_date
