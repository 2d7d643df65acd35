-- The first line of each three-character code.
SELECT *
FROM v_typed_airports
WHERE length(airport_code) = 3
QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY line_num) = 1
