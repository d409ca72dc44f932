WITH years AS (
    SELECT
        site_name,
        year,
        sum(weight) AS total_weight,
        sum(if(material_class IN ('nan', ''), weight, 0)) AS unclassified_weight,
        coalesce(
            sum(weight) FILTER (
                regexp_replace(lower(material_class), '[' || white_space || ']+', ' ', 'g') IN (
                    'blue wrap', 'cardboard', 'compost', 'confidential paper',
                    'e-waste', 'linen reuse', 'recycling', 'x-ray film'
                )
            ),
            0
        ) AS diverted_weight,
        diverted_weight / nullif(greatest(total_weight - unclassified_weight, 0), 0) AS rate
    FROM records, blanks
    GROUP BY site_name, year
)
SELECT
    this.site_name,
    this.year,
    this.total_weight AS weight,
    this.unclassified_weight,
    this.diverted_weight,
    this.rate AS diversion_rate,
    this.rate - previous.rate AS rate_change
FROM years AS this
LEFT JOIN years AS previous
    ON previous.site_name = this.site_name AND previous.year::INT = this.year::INT - 1
