WITH stored AS (
    SELECT cells, month_year, weight, coalesce(min(landed_at) >= '2026-07-01', true) AS is_new
    FROM dated_lines LEFT JOIN deliveries USING (delivery_id)
    GROUP BY ALL
)
SELECT
    month_year,
    count(*) AS record_count,
    sum(weight) AS weight,
    count(*) FILTER (is_new) AS new_records,
    CASE new_records WHEN 0 THEN 'kept' WHEN count(*) THEN 'added' ELSE 'rewritten' END AS action
FROM stored
GROUP BY month_year
