-- The date dimension over stored and landed flights; added marks the dates without a stored flight.
WITH dates AS (
    SELECT flight_date AS date_id, bool_and(landed) AS added
    FROM (SELECT flight_date, false AS landed FROM flights UNION SELECT flight_date, true FROM v_deliveries)
    WHERE flight_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    date_id,
    year(date_id)::INTEGER AS year,
    quarter(date_id)::INTEGER AS quarter,
    month(date_id)::INTEGER AS month,
    day(date_id)::INTEGER AS day_of_month,
    (isodow(date_id) - 1)::INTEGER AS day_of_week,
    dayname(date_id) AS day_name,
    monthname(date_id) AS month_name,
    isodow(date_id) >= 6 AS is_weekend,
    CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month <= 5 THEN 'Spring' WHEN month <= 8 THEN 'Summer'
        ELSE 'Fall' END AS season,
    added
FROM dates
