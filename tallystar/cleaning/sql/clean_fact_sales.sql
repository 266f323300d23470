-- A quotient of whole cents is a true tie in floating point only if it is one exactly.
SELECT
    * EXCLUDE (received_at),
    round_even((gross_margin * 100)::DOUBLE * 10000 / nullif(sales_amount * 100, 0)::DOUBLE, 0) / 100
        AS gross_margin_pct,
    round_even((sales_amount * 100)::DOUBLE * 10000 / nullif(target_amount * 100, 0)::DOUBLE, 0) / 100
        AS target_attainment_pct,
    TRY_CAST(round_even(quantity * unit_price::DECIMAL(24, 2) * discount_pct, 2) AS DECIMAL(14, 2)) AS discount_impact,
    order_status IS DISTINCT FROM 'Cancelled' AS is_revenue_eligible
FROM typed_lines
ANTI JOIN rejected_sales_lines USING (source_row)
