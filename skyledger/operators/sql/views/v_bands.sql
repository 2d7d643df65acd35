-- The weather bands of the reports, each with the edge below which it ends.
SELECT *, lag(high, 1, '-inf'::DOUBLE) OVER (PARTITION BY measure ORDER BY high) AS low
FROM (VALUES
    ('temperature', 32, 'Below Freezing (<32F)'),
    ('temperature', 50, 'Cold (32-50F)'),
    ('temperature', 70, 'Moderate (50-70F)'),
    ('temperature', 85, 'Warm (70-85F)'),
    ('temperature', 'inf'::DOUBLE, 'Hot (>85F)'),
    ('visibility', 1, 'Very Low (<1 mi)'),
    ('visibility', 3, 'Low (1-3 mi)'),
    ('visibility', 5, 'Moderate (3-5 mi)'),
    ('visibility', 10, 'Good (5-10 mi)'),
    ('visibility', 'inf'::DOUBLE, 'Excellent (10+ mi)'),
    ('wind', 5, 'Calm (<5 mph)'),
    ('wind', 15, 'Light (5-15 mph)'),
    ('wind', 25, 'Moderate (15-25 mph)'),
    ('wind', 35, 'Strong (25-35 mph)'),
    ('wind', 'inf'::DOUBLE, 'Severe (35+ mph)')
) bands (measure, high, band)
