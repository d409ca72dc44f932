SELECT
    year,
    month,
    bio_rows,
    case_rows,
    bio_weight,
    surg_hours,
    if(in_both, 'both', if(bio_rows > 0, 'waste_only', 'cases_only')) AS status
FROM periods
WHERE facility IS NULL
