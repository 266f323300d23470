WITH missing AS (
    UNPIVOT (
        SELECT 'dim_date' AS table_name, count(*) - count(COLUMNS(['date_key', 'full_date', 'year', 'month_number']))
        FROM clean_dim_date
        UNION ALL BY NAME
        SELECT
            'dim_product' AS table_name,
            count(*)
                - count(COLUMNS(['product_key', 'product_id', 'product_name', 'category', 'unit_cost', 'list_price']))
        FROM clean_dim_product
        UNION ALL BY NAME
        SELECT
            'dim_customer' AS table_name,
            count(*) - count(COLUMNS(['customer_key', 'customer_id', 'customer_name', 'segment']))
        FROM clean_dim_customer
        UNION ALL BY NAME
        SELECT
            'dim_employee' AS table_name,
            count(*) - count(COLUMNS(['employee_key', 'employee_id', 'full_name', 'department']))
        FROM clean_dim_employee
        UNION ALL BY NAME
        SELECT
            'dim_region' AS table_name,
            count(*) - count(COLUMNS(['region_key', 'country', 'region', 'city', 'currency']))
        FROM clean_dim_region
        UNION ALL BY NAME
        SELECT
            'fact_sales' AS table_name,
            count(*) - count(COLUMNS('^(.*_key|order_id|quantity|unit_price|sales_amount|cogs)$'))
        FROM fact_sales
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME col VALUE n
),
repeated (table_name, col, n) AS (
    SELECT 'dim_date', 'date_key', count(*) - count(DISTINCT [date_key]) FROM clean_dim_date
    UNION ALL SELECT 'dim_product', 'product_key', count(*) - count(DISTINCT [product_key]) FROM clean_dim_product
    UNION ALL SELECT 'dim_customer', 'customer_key', count(*) - count(DISTINCT [customer_key]) FROM dim_customer
    UNION ALL SELECT 'dim_employee', 'employee_key', count(*) - count(DISTINCT [employee_key]) FROM dim_employee
    UNION ALL SELECT 'dim_region', 'region_key', count(*) - count(DISTINCT [region_key]) FROM dim_region
    UNION ALL SELECT 'fact_sales', 'sales_key', count(*) - count(DISTINCT [sales_key]) FROM fact_sales
),
dangling AS (
    SELECT
        name || '_key' AS col,
        'dim_' || name AS parent,
        (SELECT coalesce(sum(line_count), 0) FROM dq_orphan_keys WHERE column_name = name || '_key') AS n
    FROM unnest(['date', 'product', 'customer', 'employee', 'region']) AS names (name)
),
bounded (table_name, col, low, high, n) AS (
    SELECT 'dim_date', 'month_number', '1', '12', count(*) FROM clean_dim_date WHERE month_number NOT BETWEEN 1 AND 12
    UNION ALL
    SELECT 'dim_date', 'day_of_month', '1', '31', count(*) FROM clean_dim_date WHERE day_of_month NOT BETWEEN 1 AND 31
    UNION ALL SELECT 'dim_date', 'year', '2000', '2030', count(*)
    FROM clean_dim_date WHERE year NOT BETWEEN 2000 AND 2030
    UNION ALL SELECT 'dim_product', 'unit_cost', '0', NULL, count(*) FROM clean_dim_product WHERE unit_cost < 0
    UNION ALL SELECT 'dim_product', 'list_price', '0', NULL, count(*) FROM clean_dim_product WHERE list_price < 0
    UNION ALL SELECT 'fact_sales', 'quantity', '1', NULL, count(*) FROM fact_sales WHERE quantity < 1
    UNION ALL SELECT 'fact_sales', 'unit_price', '0.01', NULL, count(*) FROM fact_sales WHERE unit_price < 0.01
    UNION ALL SELECT 'fact_sales', 'discount_pct', '0', '1.0', count(*)
    FROM fact_sales WHERE discount_pct NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'fact_sales', 'sales_amount', '0', NULL, count(*) FROM fact_sales WHERE sales_amount < 0
    UNION ALL SELECT 'fact_sales', 'cogs', '0', NULL, count(*) FROM fact_sales WHERE cogs < 0
),
counted (table_name, check_name, severity, problem, n) AS (
    SELECT table_name, 'no_nulls.' || col, 'ERROR', 'rows have no ' || col, n FROM missing
    UNION ALL
    SELECT table_name, 'no_duplicate_pk.' || col, 'ERROR', 'rows repeat another row''s ' || col, n FROM repeated
    UNION ALL
    SELECT
        'fact_sales', concat('fk.', col, ' → ', parent, '.', col), 'ERROR',
        concat('rows have a ', col, ' that ', parent, ' does not know'), n
    FROM dangling
    UNION ALL
    SELECT
        table_name, concat('range.', col, ' in [', low, ', ', coalesce(high, 'None'), ']'), 'ERROR',
        concat('rows do not meet ', col, ' >= ', low, ' AND ' || col || ' <= ' || high), n
    FROM bounded
    UNION ALL
    SELECT
        'dim_date', 'valid_quarter_values', 'ERROR',
        'unknown values of quarter: ' || string_agg(label, ', ' ORDER BY label), count(*)
    FROM (SELECT DISTINCT quarter, coalesce(quarter, 'null') AS label FROM clean_dim_date)
    WHERE label NOT IN ('Q1', 'Q2', 'Q3', 'Q4')
    UNION ALL
    SELECT 'dim_product', 'list_price >= unit_cost', 'WARNING', 'rows do not meet list_price >= unit_cost', count(*)
    FROM clean_dim_product
    WHERE list_price < unit_cost
    UNION ALL
    SELECT
        'dim_customer', 'valid_segment_values', 'WARNING',
        $$rows do not meet segment IN ('Enterprise', 'Mid-Market', 'SMB', 'Startup')$$, count(*)
    FROM dim_customer
    WHERE (lower(segment) IN ('enterprise', 'mid-market', 'smb', 'startup')) IS NOT TRUE
    UNION ALL
    SELECT 'fact_sales', 'gross_margin <= sales_amount', 'WARNING',
        'rows do not meet gross_margin <= sales_amount', count(*)
    FROM fact_sales
    WHERE gross_margin > sales_amount
    UNION ALL
    SELECT
        'fact_sales', 'valid_order_status', 'ERROR',
        $$rows do not meet order_status IN ('Open', 'Confirmed', 'Shipped', 'Delivered', 'Cancelled')$$, count(*)
    FROM fact_sales
    WHERE (order_status IN ('Open', 'Confirmed', 'Shipped', 'Delivered', 'Cancelled')) IS NOT TRUE
)
SELECT
    table_name, check_name, n = 0 AS passed, if(n = 0, 'OK', n || ' ' || problem) AS message, severity,
    n::BIGINT AS row_count
FROM counted
