SELECT row_number() OVER (ORDER BY flight_count DESC, airport_code)::INTEGER AS rank_no, *
FROM v_airport_list
QUALIFY rank_no <= 15
