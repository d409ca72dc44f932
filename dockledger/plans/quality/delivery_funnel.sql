SELECT
    delivery_id,
    file_path,
    count(row_no) AS line_count,
    count(*) FILTER (fate = 'blank') AS blank_lines,
    count(*) FILTER (fate = 'duplicate') AS duplicate_lines,
    count(*) FILTER (fate IN ('missing_date', 'bad_date')) AS undated_lines,
    count(*) FILTER (fate = 'kept') AS kept_lines,
    count(*) FILTER (fate = 'kept' AND NOT is_weighed) AS zeroed_lines,
    coalesce(sum(weight) FILTER (fate = 'kept'), 0) AS weight
FROM lines FULL JOIN deliveries USING (delivery_id)
GROUP BY ALL
