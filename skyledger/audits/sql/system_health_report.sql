SELECT table_name, cnt, min(flight_date)::VARCHAR AS min_date, max(flight_date)::VARCHAR AS max_date
FROM v_row_counts LEFT JOIN flights ON table_name = 'flights'
GROUP BY ALL
