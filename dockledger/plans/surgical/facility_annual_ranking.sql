WITH yearly AS (
    SELECT year, facility, count(*) AS months, sum(bio_weight) AS pounds, sum(surg_hours) AS hours
    FROM operating_months
    WHERE facility IS NOT NULL
    GROUP BY ALL
)
SELECT
    year,
    facility,
    months::INT AS month_count,
    0.7::DOUBLE * pounds / hours AS ratio,
    0.7::DOUBLE * sum(pounds) OVER network / sum(hours) OVER network AS network_ratio,
    row_number() OVER (PARTITION BY year ORDER BY ratio, facility)::INT AS position
FROM yearly
WINDOW network AS (PARTITION BY year)
