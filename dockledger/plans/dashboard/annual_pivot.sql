WITH grid AS (
    SELECT *
    FROM
        (SELECT DISTINCT site_choice FROM record_choices WHERE site_choice NOT IN ('nan', '')),
        (SELECT DISTINCT material_class FROM records WHERE material_class NOT IN ('nan', ''))
)
SELECT
    site_choice,
    material_class,
    coalesce(sum(weight) FILTER (year = '2024'), 0) AS weight_2024,
    coalesce(sum(weight) FILTER (year = '2025'), 0) AS weight_2025,
    coalesce(sum(weight) FILTER (year = '2026'), 0) AS weight_2026
FROM grid
LEFT JOIN (FROM record_choices WHERE class_choice = 'ALL') USING (site_choice, material_class)
GROUP BY ALL
