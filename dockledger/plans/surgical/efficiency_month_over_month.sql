WITH network AS (FROM operating_months WHERE facility IS NULL)
SELECT
    this.month_year,
    this.ratio,
    previous.ratio AS previous_ratio,
    this.ratio - previous.ratio AS ratio_change,
    0.7::DOUBLE * (this.bio_weight - previous.bio_weight) / previous.surg_hours AS waste_effect,
    ratio_change - waste_effect AS hours_effect
FROM network AS this LEFT JOIN network AS previous ON previous.month_index = this.month_index - 1
