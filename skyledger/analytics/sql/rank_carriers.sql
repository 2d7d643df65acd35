WITH scored AS (
    SELECT *, unnest(['flights', 'delay', 'cancel_rate', 'on_time']) AS sort_by,
        unnest([total_flights, avg_delay, cancel_rate, on_time_pct]) AS score
    FROM v_carrier_scores
)
SELECT sort_by,
    row_number() OVER (PARTITION BY sort_by ORDER BY score DESC NULLS FIRST, carrier_code)::INTEGER AS rank_no,
    * EXCLUDE (sort_by, score)
FROM scored
QUALIFY rank_no <= 20
