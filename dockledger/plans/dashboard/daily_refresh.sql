SELECT 'records' AS dataset, count(*) AS row_count, coalesce(sum(weight), 0) AS weight FROM records
UNION ALL
SELECT 'material_classes', count(DISTINCT label), NULL
FROM record_labels
WHERE dimension = 'material_classes'
UNION ALL
SELECT 'site_locations', count(DISTINCT label), NULL
FROM record_labels
WHERE dimension = 'site_locations'
UNION ALL
SELECT 'efficiency', count(*), coalesce(sum(bio_weight), 0)
FROM periods
WHERE facility IS NULL AND in_both
