SELECT
    received_at::DATE AS received_date,
    count(*) AS row_count,
    count(*) FILTER (reason = 'orphan') AS orphan_rows,
    count(*) - count(sales_amount) AS missing_amount_rows,
    count(*) - count(quantity) AS missing_quantity_rows,
    count(*) - count(*) FILTER (order_status IN ('Open', 'Confirmed', 'Shipped', 'Delivered', 'Cancelled'))
        AS bad_status_rows,
    missing_amount_rows >= 0.01 * row_count OR missing_quantity_rows >= 0.01 * row_count AS alert
FROM typed_lines
LEFT JOIN rejected_sales_lines USING (source_row)
GROUP BY received_date
