WITH judged AS (
    SELECT
        site_name,
        CASE
            WHEN coalesce(weight_text, '') = '' THEN 'missing'
            WHEN regexp_full_match(weight_text, '-?\d{1,3}(,\d{3})+(\.\d+)?') THEN 'grouped'
            WHEN regexp_full_match(weight_text, '-?\d+(\.\d+)? *[lL][bB][sS]?') THEN 'pounds'
            WHEN regexp_full_match(weight_text, '-?\d+(\.\d+)? *[kK][gG]') THEN 'kilograms'
            ELSE 'other'
        END AS reason,
        try_cast(regexp_extract(replace(weight_text, ',', ''), '^[-.\d]+') AS DOUBLE) AS amount
    FROM records
    WHERE NOT is_weighed
)
SELECT
    site_name,
    reason,
    count(*) AS record_count,
    sum(
        CASE
            WHEN reason IN ('grouped', 'pounds') THEN amount
            WHEN reason = 'kilograms' THEN amount * 2.20462
            ELSE 0
        END
    ) AS recoverable_lbs
FROM judged
GROUP BY ALL
