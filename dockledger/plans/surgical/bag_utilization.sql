WITH loads AS (
    SELECT *, median(amount) OVER (PARTITION BY facility) AS usual_weight
    FROM log_rows
    WHERE NOT is_case AND amount > 0 AND month_no IS NOT NULL AND regexp_full_match(year, '\d{4}')
)
SELECT
    facility,
    year || '-' || printf('%02d', month_no) AS month_year,
    count(*) AS load_count,
    avg(amount) AS mean_weight,
    usual_weight,
    avg((amount < usual_weight / 2)::INT) AS light_share
FROM loads
GROUP BY facility, year, month_no, usual_weight
