WITH contents AS (
    SELECT
        delivery_id,
        min(delivery_id) OVER (PARTITION BY cells) AS first_delivery_id,
        count(*) OVER (PARTITION BY delivery_id) AS size
    FROM (SELECT DISTINCT delivery_id, cells FROM dated_lines)
)
SELECT delivery_id, first_delivery_id, count(*) AS shared_rows, count(*) / size AS shared_fraction
FROM contents
WHERE delivery_id <> first_delivery_id
GROUP BY delivery_id, first_delivery_id, size
