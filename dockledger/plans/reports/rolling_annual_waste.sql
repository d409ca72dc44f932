WITH months AS (
    SELECT site_name, year, month_year, min(service_day) AS some_day, sum(weight) AS weight
    FROM records
    GROUP BY ALL
),
pairs AS (
    SELECT
        this.*,
        earlier.year = this.year AS same_year,
        earlier.weight AS earlier_weight,
        date_diff('month', earlier.some_day, this.some_day) AS age
    FROM months AS this JOIN months AS earlier USING (site_name)
    WHERE age BETWEEN 0 AND 12
)
SELECT
    site_name,
    month_year,
    weight,
    sum(earlier_weight) FILTER (same_year) AS year_to_date,
    sum(earlier_weight) FILTER (age < 12) AS last_12_months,
    sum(earlier_weight) FILTER (age = 12) AS year_ago_weight
FROM pairs
GROUP BY ALL
