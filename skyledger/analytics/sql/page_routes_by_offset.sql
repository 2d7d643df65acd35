SELECT row_number() OVER (ORDER BY total_flights DESC, origin, destination) AS rank_no,
    origin, destination, total_flights, avg_delay, count(*) OVER () AS total_routes
FROM v_routes
QUALIFY rank_no BETWEEN 201 AND 300
