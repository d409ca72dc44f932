WITH
selections AS (
    SELECT *
    FROM
        (VALUES ('ALL'), ('Quillmarrow Medical Center')) AS sites(site_choice),
        (VALUES ('ALL'), ('Biohazard')) AS classes(class_choice)
),
grid AS (
    SELECT *
    FROM
        selections,
        (VALUES ('2024'), ('2025'), ('2026')) AS years(year),
        (SELECT DISTINCT material_class FROM records WHERE material_class NOT IN ('nan', ''))
)
SELECT
    site_choice,
    class_choice,
    'total' AS section,
    '' AS period,
    '' AS material_class,
    coalesce(sum(weight), 0) AS weight
FROM selections LEFT JOIN record_choices USING (site_choice, class_choice)
GROUP BY site_choice, class_choice
UNION ALL
SELECT site_choice, class_choice, 'trend', month_year, '', sum(weight)
FROM selections JOIN record_choices USING (site_choice, class_choice)
GROUP BY ALL
UNION ALL
SELECT site_choice, class_choice, 'annual', year, material_class, coalesce(sum(weight), 0)
FROM grid LEFT JOIN record_choices USING (site_choice, class_choice, year, material_class)
GROUP BY ALL
