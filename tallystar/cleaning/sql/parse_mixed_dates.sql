WITH texts (table_name, column_name, source_row, raw_text) AS (
    SELECT 'dim_date', 'full_date', source_row, full_date FROM dim_date
    UNION ALL SELECT 'dim_product', 'launch_date', source_row, launch_date FROM dim_product
    UNION ALL SELECT 'dim_customer', 'acquisition_date', source_row, acquisition_date FROM dim_customer
    UNION ALL SELECT 'dim_employee', 'hire_date', source_row, hire_date FROM dim_employee
    UNION ALL SELECT 'sales_extract', 'created_at', source_row, created_at FROM sales_extract
    UNION ALL SELECT 'sales_extract', 'updated_at', source_row, updated_at FROM sales_extract
),
forms (number, shape) AS (
    VALUES
        (1, '9999-99-99'),
        (2, '9999-99-99 99:99:99'),
        (3, '9999-99-99T99:99:99'),
        (4, '99/99/9999'),
        (5, '99/99/9999 99:99')
),
tried AS (
    SELECT
        *,
        try_strptime(
            trim(raw_text, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M']
        ) AS moment,
        number IS NOT NULL AND year(moment) >= 1 AND raw_text NOT SIMILAR TO '.*[ T]24:.*' AS fits
    FROM texts
    LEFT JOIN forms ON shape = regexp_replace(trim(raw_text, ' '), '[0-9]', '9', 'g')
)
SELECT
    table_name, column_name, source_row, raw_text,
    if(fits, number, NULL) AS format_number,
    if(fits, moment, NULL) AS parsed_at
FROM tried
