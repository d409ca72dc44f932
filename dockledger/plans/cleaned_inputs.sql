-- The input tables as the jobs read them. Every statement beside a job may use these.
WITH
blanks AS (
    SELECT string_agg(chr(code::INT), '') AS white_space
    FROM range(1, 12289) AS codes(code)
    WHERE regexp_matches(chr(code::INT), '[\pZ\x{9}-\x{D}\x{1C}-\x{1F}\x{85}]')
),
stripped_lines AS (
    SELECT DISTINCT
        delivery_id,
        row_no,
        struct_pack(
            service_date, site_name, material_class, weight_lbs,
            manifest_no, hauler, container_type, notes
        ) AS cells,
        trim(service_date, white_space) AS date_text,
        trim(weight_lbs, white_space) AS weight_text,
        coalesce(trim(site_name, white_space), 'nan') AS site_name,
        coalesce(trim(material_class, white_space), 'nan') AS material_class,
        coalesce(trim(container_type, white_space), 'nan') AS container_type,
        coalesce(trim(hauler, white_space), 'nan') AS hauler,
        nullif(trim(manifest_no, white_space), '') AS manifest_no
    FROM manifest_rows, blanks
),
lines AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(
                date_text,
                '[1-9]\d{3}-\d\d?-\d\d?'
                || '([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
            ) THEN try_strptime(regexp_extract(date_text, '^[^ T]+'), '%Y-%m-%d')
            WHEN regexp_full_match(
                date_text, '\d\d?/\d\d?/[1-9]\d{3}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'
            ) THEN try_strptime(split_part(date_text, ' ', 1), '%m/%d/%Y')
        END::DATE AS service_day,
        strftime(service_day, '%Y') AS year,
        strftime(service_day, '%Y-%m') AS month_year,
        coalesce(
            regexp_full_match(weight_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(weight_text AS DOUBLE)),
            false
        ) AS is_weighed,
        if(is_weighed, try_cast(weight_text AS DOUBLE), 0) AS weight,
        row_number() OVER (PARTITION BY cells ORDER BY delivery_id, row_no) = 1 AS is_first,
        CASE
            WHEN coalesce(
                cells.service_date, cells.site_name, cells.material_class, cells.weight_lbs,
                cells.manifest_no, cells.hauler, cells.container_type, cells.notes
            ) IS NULL THEN 'blank'
            WHEN NOT is_first THEN 'duplicate'
            WHEN coalesce(date_text, '') = '' THEN 'missing_date'
            WHEN service_day IS NULL THEN 'bad_date'
            ELSE 'kept'
        END AS fate
    FROM stripped_lines
),
dated_lines AS (SELECT * FROM lines WHERE service_day IS NOT NULL),
records AS (SELECT * FROM lines WHERE fate = 'kept'),
record_labels AS (
    SELECT * FROM (
        SELECT 'site_locations' AS dimension, site_name AS label, weight FROM records
        UNION ALL
        SELECT 'material_classes', material_class, weight FROM records
    )
    WHERE label NOT IN ('nan', '')
),
folded_labels AS (
    SELECT
        dimension,
        label,
        regexp_replace(lower(nfc_normalize(label)), '[' || white_space || ']+', ' ', 'g') AS folded,
        count(*) AS record_count,
        sum(weight) AS weight
    FROM record_labels, blanks
    GROUP BY ALL
),
record_choices AS (
    SELECT records.*, site_choice, class_choice
    FROM
        records,
        unnest(list_distinct(['ALL', site_name])) AS sites(site_choice),
        unnest(list_distinct(['ALL', material_class])) AS classes(class_choice)
),
log_rows AS (
    SELECT
        is_case,
        facility,
        landed_at,
        coalesce(trim(service_line, white_space), 'nan') AS service_line,
        regexp_replace(coalesce(trim(year_text, white_space), 'nan'), '\.0$', '') AS year,
        coalesce(trim(month_text, white_space), 'nan') AS month,
        list_position([monthname(make_date(2000, m, 1)) FOR m IN range(1, 13)], month) AS month_no,
        trim(amount_cell, white_space) AS amount_text,
        CASE
            WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(amount_text AS DOUBLE)) THEN amount_text::DOUBLE
            ELSE 0
        END AS amount
    FROM (
        SELECT *, false AS is_case, weight_lbs AS amount_cell FROM biowaste_log
        UNION ALL BY NAME
        SELECT *, true AS is_case, surgery_hours AS amount_cell FROM or_cases
    ), blanks
),
-- One row per facility and period, and one per period with a null facility for the network.
periods AS (
    SELECT
        facility,
        year,
        month,
        count(*) FILTER (NOT is_case) AS bio_rows,
        count(*) FILTER (is_case) AS case_rows,
        sum(amount) FILTER (NOT is_case) AS bio_weight,
        sum(amount) FILTER (is_case) AS surg_hours,
        bio_rows > 0 AND case_rows > 0 AS in_both,
        0.7::DOUBLE * bio_weight / nullif(surg_hours, 0) AS ratio,
        CASE
            WHEN abs(ratio - (floor(ratio * 1e4) + 0.5) / 1e4) <= 1e-9
                THEN 2 * floor((floor(ratio * 1e4) + 1) / 2)
            ELSE round(ratio * 1e4)
        END / 1e4 AS metric,
        CASE
            WHEN regexp_full_match(year, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(year AS DOUBLE)) THEN year::DOUBLE
            ELSE 2024
        END AS year_order,
        coalesce(max(month_no), 1) AS month_order,
        if(
            regexp_full_match(year, '\d{4}'), year || '-' || printf('%02d', max(month_no)), NULL
        ) AS month_year,
        try_cast(year AS INT)::BIGINT * 12 + max(month_no) AS month_index
    FROM log_rows
    GROUP BY GROUPING SETS ((facility, year, month), (year, month))
),
operating_months AS (
    SELECT * FROM periods WHERE in_both AND surg_hours > 0 AND month_year IS NOT NULL
)
