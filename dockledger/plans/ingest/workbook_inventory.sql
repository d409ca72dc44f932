SELECT
    file_path,
    regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
    octet_length(file_bytes) AS size_bytes,
    modified_at,
    CASE
        WHEN folder = 'inbox' AND regexp_matches(file_path, '\.xlsx?$') THEN 'waste'
        WHEN folder = 'surgery' AND ends_with(file_path, '.xlsx') THEN 'surgical'
        ELSE 'ignored'
    END AS role
FROM workbooks
