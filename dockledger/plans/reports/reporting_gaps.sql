WITH months AS (
    SELECT
        site_name,
        date_trunc('month', service_day) AS reported,
        lead(reported) OVER (PARTITION BY site_name ORDER BY reported) AS next_reported
    FROM records
    WHERE site_name NOT IN ('nan', '')
    GROUP BY site_name, reported
)
SELECT
    site_name,
    strftime(reported + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
    strftime(next_reported - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
    (date_diff('month', reported, next_reported) - 1)::INT AS missing_months
FROM months
WHERE missing_months > 0
