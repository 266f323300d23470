SELECT * REPLACE (
    nullif(regexp_replace(full_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS full_name,
    TRY_CAST(regexp_extract(hire_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS hire_date,
    (lower(trim(is_active, ' ')) IN ('false', 'f', 'no', 'n', '0')) IS NOT TRUE AS is_active
)
FROM dim_employee
