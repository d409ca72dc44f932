WITH totals AS (
    SELECT site_choice, class_choice, count(*) AS matches, sum(weight) AS pounds
    FROM record_choices
    GROUP BY ALL
)
SELECT
    choice_id,
    coalesce(matches, 0) AS record_count,
    coalesce(pounds, 0) AS weight,
    floor(weight + 0.5)::BIGINT AS rounded_weight,
    format('{:,} lbs', rounded_weight) AS caption
FROM filter_choices LEFT JOIN totals USING (site_choice, class_choice)
