WITH typed AS (
    SELECT
        source_row, product_key, product_id, product_name, category, sub_category, brand,
        TRY_CAST(
            regexp_extract(COLUMNS(['unit_cost', 'list_price']), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(10, 2)
        ),
        (lower(trim(is_active, ' ')) IN ('false', 'f', 'no', 'n', '0')) IS NOT TRUE AS is_active,
        TRY_CAST(regexp_extract(launch_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS launch_date
    FROM dim_product
)
SELECT
    *,
    CASE
        WHEN list_price <= 0 OR unit_cost >= list_price OR unit_cost < 0 THEN NULL
        WHEN unit_cost >= list_price * 0.8 THEN 'Low (<20%)'
        WHEN unit_cost >= list_price * 0.6 THEN 'Medium (20-40%)'
        WHEN unit_cost >= list_price * 0.4 THEN 'High (40-60%)'
        ELSE 'Premium (>60%)'
    END AS margin_band
FROM typed
WHERE unit_cost IS NOT NULL AND list_price IS NOT NULL
