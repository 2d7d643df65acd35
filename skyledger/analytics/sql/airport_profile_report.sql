SELECT airport_code, 'profile' AS section, 0 AS rank_no,
    a.* EXCLUDE (airport_code, created_at), s.* EXCLUDE (airport_code)
FROM airports a LEFT JOIN v_airport_stats s USING (airport_code)
UNION ALL BY NAME
SELECT airport_code, 'top_carriers' AS section, rank_no, carrier_code, carrier_name, flights AS carrier_flights
FROM v_airport_carriers SEMI JOIN airports USING (airport_code)
