WITH texts AS (
    SELECT 'dim_date' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (source_row))::VARCHAR), []) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (source_row))::VARCHAR), []) FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (source_row))::VARCHAR), []) FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_employee' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (source_row))::VARCHAR), []) FROM dim_employee
    UNION ALL BY NAME
    SELECT 'dim_region' AS table_name, coalesce(list(COLUMNS(* EXCLUDE (source_row))::VARCHAR), []) FROM dim_region
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR), []) FROM fact_sales
),
declared AS (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE content),
cells AS (SELECT table_name, column_name, unnest(content) AS text FROM declared),
known AS (
    SELECT DISTINCT column_name, text, true AS is_known FROM cells WHERE column_name = table_name[5:] || '_key'
),
counted AS (
    SELECT
        table_name,
        column_name,
        count(*) FILTER (
            text IS NULL AND column_name NOT IN (
                'launch_date', 'email', 'manager_id',
                'unit_price', 'discount_pct', 'sales_amount', 'cogs', 'gross_margin', 'target_amount'
            )
        ) AS null_rows,
        count(text) FILTER (
            CASE
                WHEN suffix(column_name, '_date')
                    THEN TRY_CAST(regexp_extract(text, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
                WHEN column_name IN ('unit_cost', 'list_price')
                    THEN TRY_CAST(
                        regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(10, 2)
                    ) IS NULL
                WHEN prefix(column_name, 'is_')
                    THEN lower(trim(text, ' ')) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
            END
        ) AS type_rows,
        count(text) FILTER (
            CASE
                WHEN column_name = 'day_of_month' THEN TRY_CAST(text AS INT) NOT BETWEEN 1 AND 31
                WHEN column_name = 'week_number' THEN TRY_CAST(text AS INT) NOT BETWEEN 1 AND 53
                WHEN column_name = 'month_number' THEN TRY_CAST(text AS INT) NOT BETWEEN 1 AND 12
                WHEN column_name = 'order_status'
                    THEN text NOT IN ('Open', 'Confirmed', 'Shipped', 'Delivered', 'Cancelled')
                WHEN column_name = 'channel' THEN text NOT IN ('Direct', 'Partner', 'Online', 'Retail')
                WHEN suffix(column_name, '_key') AND column_name <> 'sales_key' THEN is_known IS NULL
            END
        ) AS value_rows
    FROM cells
    LEFT JOIN known USING (column_name, text)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(COLUMNS(['null_rows', 'type_rows', 'value_rows']), 0),
    coalesce(null_rows + type_rows + value_rows, 0) = 0 AS passed
FROM declared
LEFT JOIN counted USING (table_name, column_name)
