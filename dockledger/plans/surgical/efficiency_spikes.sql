SELECT
    this.facility,
    this.month_year,
    this.ratio,
    median(earlier.ratio) AS baseline,
    count(*)::INT AS baseline_months
FROM operating_months AS this
JOIN operating_months AS earlier
    ON earlier.facility = this.facility AND this.month_index - earlier.month_index BETWEEN 1 AND 12
GROUP BY this.facility, this.month_year, this.ratio
HAVING baseline_months >= 6 AND this.ratio > 1.25 * baseline
