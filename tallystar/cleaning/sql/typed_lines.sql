-- The delivered order lines with their numbers and times read; unreadable text is null.
WITH formed AS (
    SELECT
        * EXCLUDE (
            quantity, unit_price, discount_pct, sales_amount, cogs, gross_margin, target_amount, created_at, updated_at
        ),
        regexp_extract(
            COLUMNS([
                'quantity', 'unit_price', 'discount_pct', 'sales_amount', 'cogs', 'gross_margin', 'target_amount'
            ]),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$',
            1
        ),
        regexp_extract(COLUMNS(['created_at', 'updated_at']), '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d) *$', 1)
    FROM sales_extract
)
SELECT
    source_row, received_at, sales_key, order_id, line_number,
    date_key, product_key, customer_key, region_key, employee_key,
    CASE WHEN TRY_CAST(quantity AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(quantity AS DOUBLE) AS INT) END AS quantity,
    TRY_CAST(unit_price AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(discount_pct AS DECIMAL(5, 2)) AS discount_pct,
    TRY_CAST(COLUMNS(['sales_amount', 'cogs', 'gross_margin', 'target_amount']) AS DECIMAL(14, 2)),
    order_status, channel,
    TRY_CAST(COLUMNS(['created_at', 'updated_at']) AS TIMESTAMP)
FROM formed
