WITH pieces AS (
    SELECT *, unnest(string_split(rejection_reason, '; ')) AS piece FROM v_distinct_rejects
)
SELECT
    split_part(piece, ': ', 1) AS reason,
    if(contains(piece, ': '), piece[strpos(piece, ': ') + 2:], '') AS bad_value,
    count(DISTINCT reject_id) AS rejected_rows,
    count(DISTINCT file_name) AS file_count,
    min(rejected_at) AS first_rejected_at,
    max(rejected_at) AS last_rejected_at
FROM pieces
WHERE piece <> ''
GROUP BY ALL
