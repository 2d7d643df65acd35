-- The raw rows of flight files; strays are left out.
SELECT * FROM flight_feed WHERE file_name LIKE '%.csv' AND file_name NOT ILIKE '%airport%'
