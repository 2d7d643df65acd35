SELECT
    *,
    (SELECT count(*) FROM v_added_flights a WHERE a.file_name = p.file_name) AS flights_added,
    (SELECT count(*) FROM v_added_rejects a WHERE a.file_name = p.file_name) AS rejects_added
FROM v_pending_counts p
