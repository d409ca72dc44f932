SELECT
    row_number() OVER (ORDER BY year_order, month_order, year, month)::INT AS position,
    month || ' ' || year AS label,
    bio_weight,
    surg_hours,
    metric
FROM periods
WHERE facility IS NULL AND in_both
