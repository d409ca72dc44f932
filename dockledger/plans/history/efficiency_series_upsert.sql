WITH actions AS (
    SELECT
        facility,
        year,
        month,
        CASE
            WHEN count(DISTINCT is_case) FILTER (landed_at < '2026-07-01') < 2 THEN 'inserted'
            WHEN max(landed_at) >= '2026-07-01' THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM log_rows
    GROUP BY ALL
)
SELECT facility, year, month, bio_weight, surg_hours, metric, action
FROM periods JOIN actions USING (facility, year, month)
WHERE in_both
