WITH judged AS (
    SELECT *, year BETWEEN '2024' AND '2026' AS charted, material_class IN ('nan', '') AS unnamed
    FROM records
)
SELECT
    site_name,
    sum(weight) AS total_weight,
    sum(if(charted AND NOT unnamed, weight, 0)) AS grid_weight,
    sum(if(charted, 0, weight)) AS other_years_weight,
    sum(if(charted AND unnamed, weight, 0)) AS unclassified_weight
FROM judged
GROUP BY ALL
