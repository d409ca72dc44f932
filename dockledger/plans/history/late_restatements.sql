WITH arrivals AS (
    SELECT cells, service_day, month_year, weight, min(landed_at) AS arrived_at
    FROM dated_lines JOIN deliveries USING (delivery_id)
    GROUP BY ALL
),
steps AS (
    SELECT
        month_year,
        strftime(arrived_at, '%Y-%m') AS landed_month,
        date_diff('month', service_day, arrived_at::DATE)::INT AS lag_months,
        count(*) AS record_count,
        sum(weight) AS weight
    FROM arrivals
    GROUP BY ALL
)
SELECT *, sum(weight) OVER (PARTITION BY month_year ORDER BY landed_month) AS known_weight
FROM steps
