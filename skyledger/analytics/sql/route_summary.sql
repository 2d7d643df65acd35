SELECT * EXCLUDE (first_date) FROM v_routes
