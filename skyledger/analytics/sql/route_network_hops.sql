WITH RECURSIVE routes AS (
    SELECT DISTINCT origin_airport AS a, dest_airport AS b
    FROM flights
    WHERE NOT cancelled AND NOT diverted AND origin_airport <> dest_airport
        AND origin_airport IN (SELECT airport_code FROM airports)
        AND dest_airport IN (SELECT airport_code FROM airports)
), search (origin, hops, frontier, seen) AS (
    SELECT DISTINCT a, 0, [a], [a] FROM routes
    UNION ALL
    SELECT origin, hops + 1, list(DISTINCT b), any_value(seen) || list(DISTINCT b)
    FROM (SELECT origin, hops, seen, unnest(frontier) AS a FROM search) JOIN routes USING (a)
    WHERE NOT list_contains(seen, b)
    GROUP BY origin, hops
)
SELECT origin, hops, len(frontier) AS airports_reached, len(seen) - 1 AS reached_so_far,
    list_min(frontier) AS first_airport
FROM search
WHERE hops > 0
