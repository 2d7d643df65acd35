WITH scoped AS (
    SELECT unnest(['overall', 'origin']) AS scope,
        origin, o.city AS origin_city, destination, d.city AS dest_city, total_flights, avg_delay
    FROM v_routes JOIN airports o ON o.airport_code = origin JOIN airports d ON d.airport_code = destination
)
SELECT scope, row_number() OVER list::INTEGER AS rank_no, * EXCLUDE (scope)
FROM scoped
WINDOW list AS (PARTITION BY if(scope = 'origin', origin, NULL) ORDER BY total_flights DESC, origin, destination)
QUALIFY rank_no <= 15
