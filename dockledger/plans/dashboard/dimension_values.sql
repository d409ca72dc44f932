SELECT dimension, label, row_number() OVER (PARTITION BY dimension ORDER BY label)::INT AS position
FROM record_labels
GROUP BY dimension, label
