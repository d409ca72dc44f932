SELECT site_choice, class_choice, count(*) AS record_count, sum(weight) AS weight
FROM record_choices
WHERE site_choice NOT IN ('nan', '') AND class_choice NOT IN ('nan', '')
GROUP BY ALL
