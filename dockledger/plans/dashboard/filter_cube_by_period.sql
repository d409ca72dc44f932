SELECT
    site_choice,
    class_choice,
    grain,
    if(grain = 'month', month_year, year) AS period,
    sum(weight) AS weight
FROM record_choices, (VALUES ('month'), ('year')) AS grains(grain)
WHERE site_choice NOT IN ('nan', '') AND class_choice NOT IN ('nan', '')
GROUP BY ALL
