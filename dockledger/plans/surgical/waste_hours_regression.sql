WITH fits AS (
    SELECT
        facility,
        count(*)::INT AS month_count,
        month_count >= 3 AND count(DISTINCT round(surg_hours, 9)) > 1 AS has_line,
        count(DISTINCT round(bio_weight, 9)) > 1 AS has_variance,
        covar_pop(bio_weight, surg_hours) / var_pop(surg_hours) AS slope,
        avg(bio_weight) - slope * avg(surg_hours) AS intercept,
        corr(bio_weight, surg_hours) ^ 2 AS explained
    FROM operating_months
    WHERE facility IS NOT NULL
    GROUP BY facility
)
SELECT
    facility,
    month_count,
    if(has_line, intercept, NULL) AS base_lbs,
    if(has_line, slope, NULL) AS lbs_per_hour,
    if(has_line AND has_variance, explained, NULL) AS r_squared
FROM fits
