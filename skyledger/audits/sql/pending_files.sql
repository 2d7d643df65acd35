SELECT file_name, landed_at, status AS last_status,
    (SELECT count(*) FROM flight_feed f WHERE f.file_name = l.file_name) AS row_count
FROM landed_files l LEFT JOIN (FROM load_runs WHERE source = 'flights') USING (file_name)
WHERE file_name LIKE '%.csv' AND file_name NOT ILIKE '%airport%' AND status IS DISTINCT FROM 'completed'
