WITH
names AS (
    SELECT number, lower(monthname(make_date(2000, number, 1))) AS name
    FROM range(1, 13) AS months(number)
),
spellings AS (
    SELECT DISTINCT number, spelling
    FROM names, unnest([name, name[:3], number::TEXT, printf('%02d', number)]) AS forms(spelling)
)
SELECT
    year || '-' || printf('%02d', number) AS month_year,
    sum(amount) FILTER (NOT is_case) AS bio_weight,
    sum(amount) FILTER (is_case) AS surg_hours,
    0.7::DOUBLE * bio_weight / nullif(surg_hours, 0) AS ratio,
    count(*) FILTER (month_no IS NULL) AS repaired_rows
FROM log_rows JOIN spellings ON lower(month) = spelling
WHERE regexp_full_match(year, '\d{4}')
GROUP BY year, number
HAVING count(DISTINCT is_case) = 2
