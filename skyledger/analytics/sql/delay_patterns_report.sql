SELECT 'by_day_of_week' AS section, day_name AS label, day_of_week AS sort_order, total_flights, avg_delay, delayed_pct
FROM v_weekday_delays
UNION ALL
SELECT 'by_month', month_name, month, total_flights, avg_delay, delayed_pct
FROM v_month_delays
UNION ALL BY NAME
SELECT 'delay_type_breakdown' AS section, delay_type AS label,
    row_number() OVER (ORDER BY flights_affected DESC, delay_type)::INTEGER AS sort_order, flights_affected, avg_minutes
FROM v_cause_totals
