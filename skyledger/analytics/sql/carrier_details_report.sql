SELECT carrier_code, carrier_name, 'monthly_trend' AS section, m.* EXCLUDE (carrier_code)
FROM carriers JOIN v_carrier_months m USING (carrier_code)
UNION ALL BY NAME
SELECT carrier_code, carrier_name, 'delay_breakdown' AS section, 0 AS month, c.* EXCLUDE (carrier_code)
FROM carriers LEFT JOIN v_carrier_causes c USING (carrier_code)
