SELECT carrier_code, carrier_name, dot_id, false AS added FROM carriers
UNION ALL
SELECT carrier_code, coalesce(carrier_name, 'Carrier ' || carrier_code), dot_id, true
FROM v_added_carriers LEFT JOIN carrier_names USING (carrier_code)
