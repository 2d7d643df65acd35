SELECT * FROM v_route_carriers
