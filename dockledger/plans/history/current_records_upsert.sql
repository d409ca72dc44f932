WITH current_files AS (
    SELECT DISTINCT ON (file_path) *
    FROM deliveries
    ORDER BY file_path, landed_at DESC, delivery_id DESC
),
current_records AS (
    SELECT DISTINCT cells, month_year, site_name, material_class, weight
    FROM dated_lines JOIN current_files USING (delivery_id)
    WHERE NOT removed
)
SELECT month_year, site_name, material_class, count(*) AS record_count, sum(weight) AS weight
FROM current_records
GROUP BY ALL
