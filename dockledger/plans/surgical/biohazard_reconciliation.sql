WITH
logged AS (
    SELECT facility, month_year, bio_weight AS log_weight
    FROM periods
    WHERE facility IS NOT NULL AND month_year IS NOT NULL AND bio_rows > 0
),
shipped AS (
    SELECT site_name AS facility, month_year, sum(weight) AS manifest_weight
    FROM records
    WHERE material_class = 'Biohazard' AND site_name IN (SELECT facility FROM biowaste_log)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(log_weight, 0) - coalesce(manifest_weight, 0) AS difference,
    CASE
        WHEN log_weight IS NULL THEN 'manifest_only'
        WHEN manifest_weight IS NULL THEN 'log_only'
        ELSE 'both'
    END AS status
FROM logged FULL JOIN shipped USING (facility, month_year)
