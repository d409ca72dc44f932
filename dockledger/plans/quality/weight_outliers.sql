WITH limits AS (
    SELECT
        material_class,
        container_type,
        list(weight ORDER BY weight)[(count(*) + 3) // 4] AS q1,
        list(weight ORDER BY weight)[(3 * count(*) + 3) // 4] AS q3,
        q3 + 3 * (q3 - q1) AS upper_limit
    FROM records
    WHERE weight > 0
    GROUP BY material_class, container_type
    HAVING count(*) >= 20
)
SELECT delivery_id, row_no, material_class, container_type, weight, upper_limit
FROM records JOIN limits USING (material_class, container_type)
WHERE weight > upper_limit
