SELECT
    manifest_no,
    count(DISTINCT (service_day, site_name, material_class, weight)) AS version_count,
    count(DISTINCT service_day) AS day_count,
    count(DISTINCT site_name) AS site_count,
    count(DISTINCT material_class) AS class_count,
    min(weight) AS min_weight,
    max(weight) AS max_weight
FROM records
WHERE manifest_no IS NOT NULL
GROUP BY manifest_no
HAVING version_count > 1
