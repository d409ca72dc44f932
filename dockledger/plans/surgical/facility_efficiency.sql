SELECT
    facility,
    year,
    month,
    row_number() OVER in_time_order::INT AS position,
    bio_weight,
    surg_hours,
    metric
FROM periods
WHERE facility IS NOT NULL AND in_both
WINDOW in_time_order AS (PARTITION BY facility ORDER BY year_order, month_order, year, month)
