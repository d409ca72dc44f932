SELECT
    delivery_id,
    row_no,
    cells.service_date,
    site_name,
    material_class,
    cells.weight_lbs,
    cells.manifest_no,
    cells.hauler,
    cells.container_type,
    cells.notes,
    service_day,
    year,
    month_year,
    weight
FROM records
