WITH documents AS (
    SELECT origin, count(*) AS routes_total,
        list(struct_pack(destination, first_date, total_flights, avg_delay)
            ORDER BY total_flights DESC, destination)[:20] AS listed
    FROM v_routes
    GROUP BY origin
)
SELECT origin, routes_total, len(listed) AS routes_listed,
    list_sum([route.total_flights FOR route IN listed])::BIGINT AS flights_listed,
    to_json(listed)::VARCHAR AS report_json
FROM documents
