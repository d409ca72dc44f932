SELECT
    manifest_no,
    service_day,
    site_name,
    material_class,
    weight,
    count(*) AS copies,
    weight * (copies - 1) AS excess_weight
FROM records
WHERE manifest_no IS NOT NULL
GROUP BY manifest_no, service_day, site_name, material_class, weight
HAVING copies > 1
