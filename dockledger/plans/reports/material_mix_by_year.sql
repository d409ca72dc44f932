WITH
sums AS (SELECT site_name, year, material_class, sum(weight) AS weight FROM records GROUP BY ALL),
totals AS (
    SELECT site_name, year, sum(weight) AS weight FROM records GROUP BY ALL HAVING sum(weight) > 0
)
SELECT
    this.*,
    this.weight / total.weight AS share,
    coalesce(previous.weight, 0) / previous_total.weight AS previous_share
FROM sums AS this
LEFT JOIN totals AS total USING (site_name, year)
LEFT JOIN totals AS previous_total
    ON previous_total.site_name = this.site_name AND previous_total.year::INT = this.year::INT - 1
LEFT JOIN sums AS previous
    ON previous.site_name = this.site_name
    AND previous.material_class = this.material_class
    AND previous.year::INT = this.year::INT - 1
