-- Every calendar row with its date and flags read.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(full_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS full_date,
    (lower(trim(is_weekend, ' ')) IN ('false', 'f', 'no', 'n', '0')) IS NOT TRUE AS is_weekend,
    (lower(trim(is_holiday, ' ')) IN ('false', 'f', 'no', 'n', '0')) IS NOT TRUE AS is_holiday
)
FROM dim_date
