WITH reports AS (
    SELECT DISTINCT ON (sales_key, updated_at) sales_key, updated_at, order_status
    FROM typed_lines
    WHERE sales_key IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY source_row DESC
),
changes AS (
    SELECT * FROM reports
    QUALIFY [order_status] IS DISTINCT FROM lag([order_status]) OVER (PARTITION BY sales_key ORDER BY updated_at)
)
SELECT
    sales_key,
    (row_number() OVER history)::INT AS version,
    order_status,
    updated_at AS valid_from,
    lead(updated_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY sales_key ORDER BY updated_at)
