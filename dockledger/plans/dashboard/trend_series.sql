WITH
pairs AS (
    SELECT DISTINCT site_choice, class_choice
    FROM filter_choices
    WHERE site_choice IS NOT NULL AND class_choice IS NOT NULL
),
monthly AS (
    SELECT site_choice, class_choice, month_year, sum(weight) AS weight
    FROM record_choices
    GROUP BY ALL
)
SELECT
    site_choice,
    class_choice,
    coalesce(list(month_year ORDER BY month_year) FILTER (month_year IS NOT NULL), []) AS months,
    coalesce(list(weight ORDER BY month_year) FILTER (month_year IS NOT NULL), []) AS weights
FROM pairs LEFT JOIN monthly USING (site_choice, class_choice)
GROUP BY ALL
