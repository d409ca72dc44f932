SELECT
    delivery_id,
    row_no,
    file_path,
    site_name,
    service_day,
    landed_at,
    weight,
    if(service_day > landed_at::DATE, 'future', 'too_old') AS problem
FROM records JOIN deliveries USING (delivery_id)
WHERE service_day NOT BETWEEN landed_at::DATE - 730 AND landed_at::DATE
