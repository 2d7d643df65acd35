SELECT origin, destination, 'carriers' AS section,
    row_number() OVER (PARTITION BY origin, destination ORDER BY flights DESC, carrier_code)::INTEGER AS rank_no,
    carrier_code, carrier_name, flights AS total_flights, avg_delay
FROM v_route_carriers
UNION ALL BY NAME
SELECT * EXCLUDE (first_date), 'summary' AS section, 0 AS rank_no FROM v_routes
