SELECT
    dimension,
    label,
    folded,
    first(label) OVER (form ORDER BY record_count DESC, label) AS suggested_label,
    record_count,
    weight
FROM folded_labels
WINDOW form AS (PARTITION BY dimension, folded)
QUALIFY count(*) OVER form > 1
