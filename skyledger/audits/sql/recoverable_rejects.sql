WITH resolvable AS (
    SELECT unnest(['Unknown origin airport: ', 'Unknown dest airport: ']) || airport_code AS piece
    FROM (SELECT airport_code FROM airports UNION SELECT airport_code FROM v_offered_airports)
), rejects AS (
    SELECT file_name, avg((piece IN (FROM resolvable))::INTEGER) AS resolved_share
    FROM (SELECT *, unnest(string_split(rejection_reason, '; ')) AS piece FROM v_distinct_rejects)
    WHERE source = 'flights'
    GROUP BY file_name, reject_id
)
SELECT
    file_name,
    count(*) AS rejected_rows,
    count(*) FILTER (resolved_share = 1) AS recoverable,
    count(*) FILTER (resolved_share > 0 AND resolved_share < 1) AS partly_resolved,
    count(*) FILTER (resolved_share = 0) AS unresolved
FROM rejects
GROUP BY ALL
