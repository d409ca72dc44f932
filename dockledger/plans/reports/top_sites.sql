WITH sums AS (
    SELECT year, material_class, site_name, sum(weight) AS weight
    FROM records
    WHERE site_name NOT IN ('nan', '') AND material_class NOT IN ('nan', '')
    GROUP BY ALL
)
SELECT
    year,
    material_class,
    row_number() OVER (peers ORDER BY weight DESC, site_name)::INT AS position,
    site_name,
    weight,
    if(sum(weight) OVER peers > 0, weight / sum(weight) OVER peers, NULL) AS share
FROM sums
WINDOW peers AS (PARTITION BY year, material_class)
QUALIFY position <= 10
