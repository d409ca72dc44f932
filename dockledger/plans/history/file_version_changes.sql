WITH
versions AS (
    SELECT
        *,
        row_number() OVER history::INT AS version_no,
        lead(landed_at) OVER history AS valid_to,
        lead(delivery_id) OVER history AS next_id
    FROM deliveries
    WINDOW history AS (PARTITION BY file_path ORDER BY landed_at, delivery_id)
),
contents AS (FROM dated_lines JOIN versions USING (delivery_id) WHERE NOT removed),
own AS (SELECT delivery_id, cells, weight FROM contents),
inherited AS (SELECT next_id AS delivery_id, cells, weight FROM contents),
changes AS (
    SELECT *, 1 AS sign FROM (FROM own EXCEPT FROM inherited)
    UNION ALL
    SELECT *, -1 FROM (FROM inherited EXCEPT FROM own)
)
SELECT
    delivery_id,
    file_path,
    version_no,
    landed_at AS valid_from,
    valid_to,
    count(*) FILTER (sign = 1) AS added_rows,
    count(*) FILTER (sign = -1) AS deleted_rows,
    coalesce(sum(sign * weight), 0) AS weight_change
FROM versions LEFT JOIN changes USING (delivery_id)
GROUP BY ALL
